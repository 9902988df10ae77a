"""PII detection and redaction. See ``detection`` for operators and ``skip_chain`` for the model."""
