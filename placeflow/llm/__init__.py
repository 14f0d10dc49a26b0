"""Training-data operators: tokenizing, quality, privacy, secrets and duplicate removal."""
