"""Batch jobs for model training and table maintenance. Each is safe to rerun after a failure."""
