"""Feature selection, hold-out splits, MLlib models and their evaluation."""
