"""DataFrame transformations for cleaning, weather, features and delay reports."""
