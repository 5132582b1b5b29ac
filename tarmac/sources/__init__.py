"""Readers and writers for flight files, weather pages, metric reports and stored tables."""
