"""Operators that turn a table of raw documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Unless its docstring says otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- Each input row produces one output row. Null or duplicate ``doc_id`` values pass through
  unchanged, and duplicate rows produce duplicate results.
- Empty input produces an empty result with the usual schema.
- Other columns do not affect the result, regardless of their names. Reports drop them; operators
  that filter or rewrite documents pass them through unchanged.
"""
