"""Operators that prepare text corpora for language-model training, built on Spark DataFrames.

Every operator takes a table of documents (``doc_id``, ``text`` and, where needed, ``source``) and
reads only the columns it names, so further columns may be present under any name. A null text
counts as the empty text. ``doc_id`` identifies a document.
"""
