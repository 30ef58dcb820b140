"""Training, out-of-fold scoring and ensembling."""
