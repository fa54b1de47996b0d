"""Operators that turn a corpus of documents into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column; some also read
``lang`` and ``source``. Unless documented otherwise, all operators follow these rules:

* Each input row produces one output row, even when rows or ids are duplicated.
* Null text is treated as an empty string. Null ids sort last.
* Other columns never affect the result. A column named like an output column is overwritten.
* Empty input produces an empty result with the usual schema.
"""
