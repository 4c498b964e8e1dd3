from quotelake.llm.line_dedup import drop_repeated_lines
from tests.llm.samples import ODD, documents


def test_first_occurrence_stays_and_offsets_are_kept(spark):
    line = "a line of five words"
    rows = [(3, f"top\n{line}\nend"), (1, f"{line}\nshort"), (2, f"A  line of five\twords\nshort\n{line}"), (4, None), (5, ""), (6, "short")]
    got = {r.doc_id: r for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert {d: r.kept_text for d, r in got.items()} == {1: f"{line}\nshort", 2: "", 3: "top\nend", 4: "", 5: "", 6: ""}
    texts = dict(rows)
    assert [texts[3][x.start : x.end] for x in got[3].removed] == [f"{line}\n"] and got[3].removed[0].first_id == 1
    assert [texts[2][x.start : x.end] for x in got[2].removed] == ["A  line of five\twords\n", "short\n", line] and got[2].n_removed == 3
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_lines_without_blanks_are_removed_and_blank_lines_stay(spark):
    rows = [(1, "one\n\n日本語の長い段落"), (2, "new\n\nOne\n日本語の長い段落\n\nend")]
    got = {r.doc_id: r.kept_text for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "new\n\n\nend"}


def test_sentences_are_found_inside_longer_and_changed_lines(spark):
    rows = [
        (1, "It rained all day. Nobody came! 雨が降った。誰も来なかった。"),
        (2, "First of all, hello. It rained  all day. Somebody came!\nNobody came! It rained all day.\n晴れた。誰も来なかった。"),
    ]
    got = {r.doc_id: r for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert {d: r.kept_text for d, r in got.items()} == {1: rows[0][1], 2: "First of all, hello. Somebody came!\n晴れた。"}
    assert [rows[1][1][x.start : x.end] for x in got[2].removed] == [
        "It rained  all day. ", "Nobody came! ", "It rained all day.\n", "誰も来なかった。"
    ]


def test_rows_that_share_an_id_keep_each_line_once(spark):
    rows = [*ODD, (12, "one two\nnew"), (12, "one two\nnew"), (12, "new\nother"), (None, "other\nno id"), (None, "no id")]
    got = sorted((r.doc_id or 99, r.kept_text) for r in drop_repeated_lines(documents(spark, rows)).collect())
    kept = {3: "one two", 5: " \t\n ", 7: ODD[6][1], 8: ODD[7][1]}
    assert got == sorted([*((d, kept.get(d, "")) for d, *_ in ODD), (12, ""), (12, ""), (12, "new\nother"), (99, ""), (99, "no id")])
