"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to the stored
tables ``documents``, ``pages`` and ``labels``. The rest of the library does not depend on this
subpackage.
"""
