"""Load and maintain the stored tables. Unlike operators, these functions write to storage."""
