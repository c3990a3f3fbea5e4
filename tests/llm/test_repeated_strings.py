"""The suffix sort and the removal of repeated byte strings against brute force; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import repeated_strings, suffix_sort
from millrace.llm.columns import unpack


@pytest.mark.parametrize("size", [1, 3, 8, 9, 20])
def test_suffix_sort_equals_plain_sorting(size):
    draw = random.Random(size)
    for letters in (b"a", b"ab", b"abcdefgh") * 12:
        raw = bytes(draw.choices(letters, k=draw.randint(size, 130)))
        starts = np.arange(len(raw) - size + 1)
        group = np.sort([draw.randrange(3) for _ in starts])
        order, shared = suffix_sort.sort_suffixes(suffix_sort.padded(np.frombuffer(raw, np.uint8)), starts, size, group)
        keys = [(group[i], raw[i:i + size]) for i in order]
        assert keys == sorted((group[i], raw[i:i + size]) for i in starts)
        for before, this, n in zip(keys, keys[1:], shared[1:], strict=False):
            agree = next((i for i in range(size) if before[1][i] != this[1][i]), size)
            assert n == (agree if before[0] == this[0] else 0)


def test_a_weak_polynomial_is_replaced(monkeypatch):
    """With one seed that makes all hashes equal, the check of neighbours must notice."""
    whole = suffix_sort.Suffixes.__init__

    def weak(self, data, size, seed=0):
        whole(self, data, size, seed)
        if seed == 0:
            self.sums[:] = 0

    monkeypatch.setattr(suffix_sort.Suffixes, "__init__", weak)
    raw = bytes(random.Random(1).choices(b"ab", k=200))
    order, _ = suffix_sort.sort_suffixes(suffix_sort.padded(np.frombuffer(raw, np.uint8)), np.arange(181), 20)
    assert [raw[i:i + 20] for i in order] == sorted(raw[i:i + 20] for i in range(181))


def brute_force(texts: list[str | None], size: int) -> list[tuple[int, int, int, bytes]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + size] for t in raw for i in range(len(t) - size + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


def check(spark, texts: list[str | None], size: int) -> int:
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, spans string").repartition(3)
    got = sorted(repeated_strings.remove_repeated_strings(spark, docs, size=size).collect())
    assert [r.spans for r in got] == ["clash"] * len(texts)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == brute_force(texts, size)
    return sum(r.n_removed for r in got)


@pytest.mark.parametrize("size", [2, 7, 30, 200])
def test_repeated_strings_equal_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(repeated_strings, "PART_BYTES", 2000)
    draw = random.Random(size)
    text = lambda n, letters="abcdefghijklmno é日": "".join(draw.choices(letters, k=n))
    shared, base = text(size + 20), text(6 * size)
    near = [base[:i * size] + "#" + base[i * size + 1:] for i in range(6)]
    odd = [None, "", "é", "x" * size, "x" * (size + 1), "x" * (5 * size), "ab" * size, "abc" * size]
    texts = [*odd, base, base, *near, *(text(3 * size) + shared[i:] + text(size) for i in range(25)), *(text(size) for _ in range(20)), text(40, "ab") * 3]
    assert check(spark, texts, size) > 0


def test_long_texts_are_cut_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "SLICE_BYTES", 500)
    monkeypatch.setattr(repeated_strings, "SORT_BYTES", 300)
    monkeypatch.setattr(repeated_strings, "SORT_SUFFIXES", 100)
    monkeypatch.setattr(suffix_sort, "BLOCK_WORDS", 10)
    draw = random.Random(3)
    long = "".join(draw.choices("abcdefgh", k=5000))
    assert check(spark, [long + long[300:900], "z" + long[1000:1100], None, "y" * 4000], 50) > 0


def test_equal_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "abcdefgh" * 5)] * 3, "doc_id long, text string")
    got = repeated_strings.remove_repeated_strings(spark, docs, size=20).collect()
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == [(40, 1, b"")] * 3
    assert repeated_strings.remove_repeated_strings(spark, docs.limit(0), size=20).count() == 0


def test_a_looping_text_is_sent_once_a_turn():
    loop = "and so on it goes. " * 300
    texts = [f"Text {i} begins like no other, {i * i}, and then: {loop}" for i in range(20)]
    batch = pa.record_batch([pa.array(range(20), pa.int64()), pa.array(texts)], ["text_key", "text"])
    cells = [c.to_pylist()[0] for c in repeated_strings._stretches(iter([batch]), 200, 3)]
    runs = np.concatenate([unpack(c["sizes"], np.int32)[::2] for c in cells])
    assert (runs + 199).sum() < len(loop) * 5
    assert sum(len(unpack(c["owners"], np.int64)) for c in cells) < 20 * 12


def test_loops_equal_brute_force(spark):
    draw = random.Random(5)
    word = lambda n: "".join(draw.choices("abcdefgh", k=n))
    turns = [word(n) for n in (3, 17, 45, 90)]
    texts = [word(30) + turn * (400 // len(turn)) + end for turn in turns for end in ("", word(60), turn[:2], turn[:2] + word(70) + turn * 5)]
    assert check(spark, [*texts, texts[0], None, ""], 50) > 0


def test_parts_of_the_sort_are_dealt_evenly(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "PART_BYTES", 100)
    docs = spark.createDataFrame([(i, f"{i} " * 30) for i in range(20)], "doc_id long, text string")
    plan = repeated_strings.remove_repeated_strings(spark, docs, size=20)._jdf.queryExecution().executedPlan().toString()
    assert "shufflepartitionidpassthrough" in plan and "hashpartitioning(part#" not in plan and "hashpartitioning(task#" not in plan
