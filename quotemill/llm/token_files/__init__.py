"""Bit-packed token id files. See ``dataset`` for the operators and ``layout`` for the file format."""
