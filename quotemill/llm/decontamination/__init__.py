"""Detect benchmark contamination in documents. See ``screening`` for the operators."""
