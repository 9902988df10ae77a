"""Toxicity scoring with a learned lexicon. See ``scoring`` for the operators."""
