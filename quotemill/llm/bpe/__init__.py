"""Byte-level BPE: ``codec`` provides the operators and ``merge_tree`` the merge algorithm."""
