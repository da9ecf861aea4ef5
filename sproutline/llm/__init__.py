"""Operators that prepare a text corpus for language model training.

They take **documents**: any DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- When text is split into words or tokens, invalid UTF-8 bytes are treated as U+FFFD.
- Null and duplicate ids are passed through, and each duplicate row gets its own result.
- Extra columns may have any name. A result column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
