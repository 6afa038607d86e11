"""Operators that prepare a text corpus for training a language model.

``queries`` applies each of them to the input tables. The rest of the library does not depend on this package.

Unless stated otherwise, an operator reads only its documented columns, so extra columns never cause name collisions.
It returns one row per input row, including duplicates and rows with a null ``doc_id``, and no rows for an empty
table. Texts are never truncated, and spans are half-open ranges of UTF-8 byte offsets.
"""
