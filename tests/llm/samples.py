"""Small tables of made-up documents for the operator tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, digest string, kept string"


def documents(spark, rows):
    """``rows`` of (doc_id, text) or (doc_id, text, source), with extra columns under busy names."""
    made = [(r[0], r[1], "en", r[2] if len(r) > 2 else None, None, "s", "d", "k") for r in rows]
    return spark.createDataFrame(made, SCHEMA)


#: Null, empty and blank texts, repeats, one long text and other scripts.
ODD = [
    (1, None, "b"), (2, "", "a"), (3, "one two", "b"), (4, "one two", None), (5, " \t\n ", "a"), (6, "One two", "b"),
    (7, "word " * 5000, "b"), (8, "日本語 é ü 🎉", "a"), (9, "one two", "a"), (9, "one two", "a"), (10, "one two ", "a"),
]
