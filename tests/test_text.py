"""Word rules and text reports on hand-made lines."""

from __future__ import annotations

from millrace.plans import text
from tests.conftest import feed_of

# Separators are space, tab, LF, CR and form feed; vertical tab and no-break
# space stay inside words.
LINES = ["O rio  corre, o rio\tcanta", "", " - não\fnão -", "a\u000bb c d"]
EXPECTED = {"O": 1, "o": 1, "rio": 2, "corre,": 1, "canta": 1, "-": 2, "não": 2, "a\u000bb": 1, "c d": 1}


def test_word_count(spark):
    got = {r.word: r["count"] for r in text.word_count(feed_of(spark, LINES)).collect()}
    assert got == EXPECTED


def test_tokenize_positions(spark):
    got = [(r.line_no, r.position, r.word) for r in text.tokenize_lines(feed_of(spark, LINES)).orderBy("line_no", "position").collect()]
    assert got[:6] == [(1, 1, "O"), (1, 2, "rio"), (1, 3, "corre,"), (1, 4, "o"), (1, 5, "rio"), (1, 6, "canta")]
    assert [g for g in got if g[0] == 2] == []
    assert [g[2] for g in got if g[0] == 3] == ["-", "não", "não", "-"]


def test_summary_and_top(spark):
    feed = feed_of(spark, LINES + ["   \t "])
    s = text.text_corpus_summary(feed).collect()[0]
    assert (s.lines, s.blank_lines, s.words, s.distinct_words, s.singletons) == (5, 2, 12, 9, 6)
    top = [(r["rank"], r.word, r["count"]) for r in text.top_words(feed, 3).orderBy("rank").collect()]
    assert top == [(1, "-", 2), (2, "não", 2), (3, "rio", 2)]
    assert text.top_words(feed, -1).count() == 0


def test_folded_counts_merge_case_and_composition(spark):
    composed, decomposed = "não", "não"
    feed = feed_of(spark, [f"{composed} {decomposed} NÃO Rio rio RIO, rio,"])
    got = {r.word: r["count"] for r in text.word_count_folded(feed).collect()}
    assert got == {"não": 3, "rio": 2, "rio,": 2}
    assert sum(got.values()) == text.word_count(feed).agg({"count": "sum"}).collect()[0][0]
    exact = {r.word for r in text.word_count(feed).collect()}
    assert composed in exact and decomposed in exact


def test_per_file_reports(spark):
    a = feed_of(spark, ["x y x"], file_name="t/a.txt")
    b = feed_of(spark, ["x z"], file_name="t/b.txt")
    again = feed_of(spark, ["x y x"], file_name="t/a.txt", received_at="2024-03-02 00:00:00")
    feed = a.unionByName(b).unionByName(again)
    by_file = {(r.file_name, r.word): r["count"] for r in text.word_count_by_file(feed).collect()}
    assert by_file == {("t/a.txt", "x"): 4, ("t/a.txt", "y"): 2, ("t/b.txt", "x"): 1, ("t/b.txt", "z"): 1}
    files = {r.word: r.files for r in text.word_file_frequency(feed).collect()}
    assert files == {"x": 2, "y": 1, "z": 1}
