"""Training, tuning, persistence and evaluation of purchase models."""
