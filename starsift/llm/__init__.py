"""Corpus preparation for language model training: filtering, deduplication, pseudonymisation and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is
treated as empty, text is never truncated, and all other columns are ignored regardless of their names.
Per-document operators preserve every row. Operators that compare or order documents use
:func:`starsift.llm.corpus.measure`, which defines how null and duplicate ids are handled.
"""
