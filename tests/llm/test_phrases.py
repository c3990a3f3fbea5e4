"""Phrase mining against brute force over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from millrace.llm import phrases
from millrace.llm.phrases import collocations, frequent_phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, count string"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, min_count, max_words):
    """Counts per language, and the ranked collocations."""
    found, total = Counter(), Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, " ".join(words[i:i + n])) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    frequent = {k: c for k, c in found.items() if c >= min_count}
    ranked = []
    for (lang, phrase), a in frequent.items():
        words = phrase.split(" ")
        around = [c for (g, p), c in frequent.items() if g == lang and len(p) > len(phrase) and f" {phrase} " in f" {p} "]
        if len(words) > 1 and all(100 * c < 80 * a for c in around):
            cuts = [(frequent[lang, " ".join(words[:k])], frequent[lang, " ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((lang, -score, -a, phrase.encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(ranked):
        rank[lang] += 1
        out.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return frequent, total, out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = ["New", "york", "city", "of", "the", "ÉTÉ", "été", "日本", "\x01", "don't", "(a)", "x" * 300, " ", " "]
    made = []
    for i in range(400):
        parts = [draw.choice([*words, "new york city hall", "san  Francisco", "out\tof the blue"]) + draw.choice([" ", " ", " ", "  ", ". ", ",", "\n", "\r", "\t"]) for _ in range(draw.randint(0, 60))]
        made.append((i, draw.choice(["en", "en", "de", None, "und", ""]), "".join(parts), "clash", "clash"))
    return [*made, (None, None, None, None, None), (1, "en", "", None, None), (2, "xx", " .,; ", None, None), made[5], made[5]]


@pytest.mark.parametrize("sample", [0.0, 0.1, 1.0])
def test_phrases_equal_brute_force_whatever_the_sample(spark, rows, sample):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    frequent, total, ranked = brute_force(rows, 12, 4)
    got = {(r.lang, r.phrase): r["count"] for r in frequent_phrases(spark, docs, min_count=12, sample=sample).collect()}
    assert got == frequent | {(lang, ""): n for lang, n in total.items() if n}
    best = collocations(spark, docs, min_count=12, top=40, sample=sample).collect()
    assert sorted(map(tuple, best)) == sorted(r for r in ranked if r[1] <= 40) and len(best) > 50


def test_whatever_the_sample_misses_takes_one_more_pass(spark, monkeypatch):
    passes, often = [], phrases._often
    monkeypatch.setattr(phrases, "_often", lambda *args: passes.append(args) or often(*args))
    docs = spark.createDataFrame([(i, "en", "one two three four five") for i in range(20)], "doc_id long, lang string, text string")
    got = {r.phrase: r["count"] for r in frequent_phrases(spark, docs, min_count=12, sample=0.0).collect()}
    assert len(got) == 1 + 5 + 4 + 3 + 2 and got["two three four five"] == 20
    assert len(passes) == 3


def test_empty_tables_have_no_phrases(spark):
    assert collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark, spark.createDataFrame([(1, "en", None, None, None)], SCHEMA)).count() == 0
