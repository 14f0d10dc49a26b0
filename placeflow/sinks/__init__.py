"""Outputs: dated snapshot folders and the key-value store writer."""
