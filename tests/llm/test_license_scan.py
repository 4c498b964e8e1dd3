import random
import re

from pyspark.sql import functions as F

from quotelake.llm.license_rules import PHRASES, signature_rules
from quotelake.llm.license_scan import _outermost, scan_licenses
from tests.llm.samples import ODD, documents

# Made-up notices for the test.
TEXTS = ODD + [
    (20, "Licensed under CC BY-NC 4.0.\nAll rights\treserved. all Rights Reserved", "a"),
    (21, "under the GNU General Public License, version 3 or later; cc by cc by", "a"),
    (22, "accc by; CC BY; generalpublic license, general public licenses", "a"),
    (23, "plain text " * 400 + "Apache License 2.0 " + "and more " * 300 + "CC-BY", "a"),
    (24, "---", "a"),
]


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(places)


def test_phrases_match_word_by_word_search(spark):
    got = scan_licenses(documents(spark, TEXTS)).collect()
    assert len(got) == len(TEXTS)
    want = {d: expected(t) for d, t, *_ in TEXTS}
    assert {r.doc_id: (r.n_words, sorted((p["first"], p.label) for p in r.phrases)) for r in got} == want


def test_better_detections_suppress_those_inside_them(spark):
    got = {r.doc_id: sorted({d.label for d in r.detections}) for r in scan_licenses(documents(spark, TEXTS)).collect()}
    assert got[20] == ["cc-by-nc-4.0"] and got[21] == ["cc-by", "gpl-3-or-later"]
    assert got[23] == ["apache-2.0", "cc-by"] and got[1] == got[24] == []


def test_common_notices_have_their_labels(spark):
    notices = {
        "// SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc",
        "see https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa-3.0",
        "GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.": "gpl-3-or-later",
        "GNU General Public License as published by the Free Software Foundation, version 2.": "gpl-2",
    }
    found = scan_licenses(documents(spark, list(enumerate(notices)))).collect()
    assert {r.doc_id: [d.label for d in r.detections] for r in found} == {i: [label] for i, label in enumerate(notices.values())}


def test_sweep_keeps_what_no_better_detection_contains(spark):
    choose = random.Random(3)
    rows = [[(a := choose.randrange(n), a + choose.randrange(6), p, "x", 1.0) for p in range(n)] for n in (0, 1, 5, 40, 900)]
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, every array<struct<first:int,last:int,priority:int,label:string,certainty:double>>")
    for row in frame.select("id", _outermost(F.col("every")).alias("kept")).collect():
        every = rows[row.id]
        inside = lambda a, b: b[0] <= a[0] and a[1] <= b[1] and (b[1] - b[0] > a[1] - a[0] or b[2] < a[2])
        assert sorted(map(tuple, row.kept)) == sorted(a for a in every if not any(inside(a, b) for b in every))


def test_rules_are_many_and_valid():
    rules = signature_rules()
    assert len(rules) > 200 and all(re.compile(r.pattern) for r in rules)


def spellings(pattern):
    """Every text that a rule's pattern matches, with one stand-in for each open part."""
    pattern = re.sub(r"\[a-z\]\+|\\S\+", "x", pattern).replace(r"\d", "0")
    if part := re.search(r"\(\?:([^()]*)\)([?*]?)|\[(\w+)\]|([\w ])\?", pattern):
        inner = part[1].split("|") if part[1] is not None else list(part[3] or part[4])
        inner += [""] * bool(part[2] or part[4])
        return {s for i in inner for s in spellings(pattern[: part.start()] + i + pattern[part.end() :])}
    return {pattern}


def test_every_spelling_has_its_rules_keyword():
    for rule in signature_rules():
        found = spellings(rule.pattern)
        assert all(re.fullmatch(rule.pattern, s) for s in found)
        assert [s for s in found if f" {rule.keyword}" not in f" {s} "] == []


def test_no_python_in_the_plan(spark):
    docs = documents(spark, []).withColumn("text", F.upper("text"))
    plan = scan_licenses(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and scan_licenses(docs).count() == 0
