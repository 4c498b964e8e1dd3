"""Licence statements in texts, found by ordered signature rules with built-in functions only.

A document is searched when it has one of the rules' keywords, and a rule is tried when its own
keyword occurs. A detection that lies inside a longer one is suppressed, and of detections of the
same words only that of the highest priority stays.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.common import lower_ascii, whole_text
from quotelake.llm.license_rules import PHRASES, Rule, signature_rules

#: Runs of ASCII characters that are neither letters nor digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Marks around a match; reduced texts have no control characters.
OPEN, CLOSE = "\x01", "\x02"
#: Detections of a text that are compared with each other directly.
BLOCK = 32


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(text: Column, pattern: Column) -> Column:
    """First and last word of every match, as an array of structs."""
    marked = F.regexp_replace(text, pattern, F.lit(f"{OPEN}$0{CLOSE}"))
    words = F.when(F.contains(marked, F.lit(OPEN)), F.split(marked, " ")).otherwise(F.array().cast("array<string>"))
    # Every text begins with a blank, so its words count from 1 here.
    firsts = F.array_compact(F.transform(words, lambda word, i: F.when(F.startswith(word, F.lit(OPEN)), i - 1)))
    lasts = F.array_compact(F.transform(words, lambda word, i: F.when(F.endswith(word, F.lit(CLOSE)), i - 1)))
    return F.zip_with(firsts, lasts, lambda first, last: F.struct(first.alias("first"), last.alias("last")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _outermost(detections: Column) -> Column:
    """The detections that no better one contains, found in one sweep from the first word to the last.

    Of detections that start together the longest comes first, so one that ends no later than any
    before it lies inside that one. Each is compared with those before it in its block, and with how
    far all earlier blocks reach.
    """
    ordered = F.array_sort(F.transform(detections, lambda d: F.struct(d["first"].alias("first"), (-d["last"]).alias("back"), d["priority"].alias("priority"), d.alias("found"))))

    def sweep(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.array_min(F.transform(block, lambda d: d["back"])))
        earlier = _let(ends, lambda ends: F.transform(ends, lambda _, k: F.array_min(F.slice(ends, F.lit(1), k))))
        return F.flatten(F.zip_with(blocks, earlier, lambda block, back: F.filter(block, lambda d, i: (
            (back.isNull() | (d["back"] < back)) & ~F.exists(F.slice(block, F.lit(1), i), lambda e: e["back"] <= d["back"])
        ))))

    last_block = F.floor(F.greatest(F.size(detections) - 1, F.lit(0)) / BLOCK).cast("int")
    blocks = _let(ordered, lambda every: F.transform(F.sequence(F.lit(0), last_block), lambda k: F.slice(every, k * BLOCK + 1, F.lit(BLOCK))))
    return F.transform(_let(blocks, sweep), lambda d: d["found"])


def _detections(text: Column, rules: list[Rule]) -> Column:
    """Every match of every rule whose keyword occurs."""
    table = F.array(*[
        F.struct(
            F.lit(i).alias("priority"), F.lit(r.label).alias("label"), F.lit(f" {r.keyword}").alias("keyword"),
            F.lit(f"(?<= ){r.pattern}(?= )").alias("pattern"), F.lit(r.certainty).alias("certainty"),
        )
        for i, r in enumerate(rules)
    ])
    tried = F.filter(table, lambda rule: F.contains(text, rule["keyword"]))
    return F.flatten(F.transform(tried, lambda rule: F.transform(_places(text, rule["pattern"]), lambda at: F.struct(
        at["first"].alias("first"), at["last"].alias("last"), rule["priority"].alias("priority"),
        rule["label"].alias("label"), rule["certainty"].alias("certainty"),
    ))))


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document with the licence statements in its text.

    Columns: ``doc_id``, ``n_words``, ``phrases`` (places of the counted phrases) and ``detections``
    (what the rules found and no better detection contains); both are arrays of structs with
    ``first`` and ``last`` word, ``priority``, ``label`` and ``certainty``.

    Words are runs of ASCII letters and digits and of all non-ASCII characters; A to Z are
    lower-cased. Null, empty and wordless texts have no words and no detections.
    """
    rules, phrases = signature_rules() if rules is None else rules, PHRASES if phrases is None else phrases
    counted = [Rule(label, phrase, re.escape(phrase).replace(r"\ ", " "), 0.9) for phrase, label in phrases.items()]
    # One pattern of all keywords tells most documents apart from those worth a search.
    words = sorted({r.keyword for r in [*rules, *counted]})
    words = [w for w in words if not any(w != v and w.startswith(v) for v in words)]
    worth = f"(?i) (?:{'|'.join(map(re.escape, words))})"
    reduced = docs.select("doc_id", F.regexp_replace(F.concat(F.lit(" "), whole_text(), F.lit(" ")), GAPS, " ").alias("reduced"))
    gated = reduced.select(
        "doc_id", (_blanks(F.col("reduced")) - 1).cast("long").alias("n_words"),
        F.when(F.col("reduced").rlike(worth), lower_ascii(F.col("reduced"))).otherwise(" ").alias("searched"),
    )
    found = gated.select(
        "doc_id", "n_words", _detections(F.col("searched"), counted).alias("phrases"), _detections(F.col("searched"), rules).alias("every")
    )
    return found.select("doc_id", "n_words", "phrases", _outermost(F.col("every")).alias("detections"))
