"""Training data layout and ordering: examples, sequences and shards."""
