"""Operators that prepare text corpora for training language models.

Each module holds one operator that works on any DataFrame with an id and a
text column; ``jobs`` applies them to the given tables. The rest of the
library does not depend on this subpackage.
"""
