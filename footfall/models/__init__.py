"""Models trained on session data. Predictive models train only on events before a cutoff."""
