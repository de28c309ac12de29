"""Operators that prepare text for LLM training. The rest of the library does not depend on them.

Documents are rows with an integer ``doc_id`` and a ``text``. See ``corpus.documents`` for how all
operators handle missing and duplicate IDs, and ``corpus.annotate`` for how they handle other columns.
"""
