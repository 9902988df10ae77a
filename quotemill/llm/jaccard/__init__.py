"""Exact Jaccard self-join on word shingles. See ``join`` for the operators and ``rtree`` for the index."""
