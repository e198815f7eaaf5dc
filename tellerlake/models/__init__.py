"""Models trained on warehouse data. All produce deterministic scores across runs."""
