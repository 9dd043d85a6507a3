"""Training-data operators: filtering, near-duplicate removal, scoring and token output for text corpora."""
