"""Models trained on the store's records. Each is evaluated against a simple baseline on a time-based holdout set."""
