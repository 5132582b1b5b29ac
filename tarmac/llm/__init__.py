"""Text preprocessing operators for language-model training, separate from the rest of tarmac."""
