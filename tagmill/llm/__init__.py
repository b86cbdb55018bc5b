"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Null text is treated as empty, and input text is never truncated.
- Each input row is a separate document, even if it duplicates another row or has a null id.
- Other columns are never read. An output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
