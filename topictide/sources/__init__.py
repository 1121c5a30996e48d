"""Data sources and sinks: message channels, the raw archive, stored tables and saved models."""
