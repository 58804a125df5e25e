"""Batch jobs with file-based inputs and outputs: register, prepare, train, score, retrain."""
