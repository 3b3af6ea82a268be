"""Text preprocessing for language-model training."""
