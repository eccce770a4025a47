"""Data sources and storage: inputs, landing folders and stored tables."""
