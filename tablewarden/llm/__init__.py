"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, every operator follows these rules:

- Null text is treated as empty, and text is never truncated.
- A null ``doc_id`` is preserved, and sorts last where order matters.
- Duplicate rows and duplicate ids are allowed. Each input row gets its own result.
- Other columns may have any names. Scorers ignore them, and filters return them unchanged.
- An empty corpus produces an empty result with the usual schema.
"""
