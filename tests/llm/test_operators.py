"""The training-data operators against brute-force versions, round trips and held-out accuracy.

All texts are made up for these tests, broken and toxic ones included.
"""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from millrace.llm import compression_quality, decontamination, html_text, labelled, near_duplicates, piece_counts, quality_rules, repeated_passages, toxicity, warc
from millrace.llm.byte_bpe import SPLIT_PATTERN
from millrace.llm.components import connected_components
from millrace.llm.queries import tokenizer
from millrace.llm.words import find_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, copy_id string"
ODD = [None, "", "   ", "word", "a b\tc\x0bd", "tab\there\n\nline", "x" * 50_000, "日本語 テキスト 😀", "é " * 30]


def prose(seed: int, size: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(size)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [prose(i, 80) for i in range(12)]
    shared = prose(99, 50)
    near = [base[0][:40] + ["changed"] + base[0][41:], base[0][:20] + ["other"] + base[0][21:]]
    long = prose(7, 60_000)
    rows = [*base, *near, base[1], base[1], base[2] + shared, shared + base[3][:30], base[4][:20] + shared[:34], long]
    return [*ODD, *(" ".join(x) for x in rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Rows with names that clash with results; the last two are equal and have no id."""
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, texts[-2], "clash", "clash")] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_passages_equal_brute_force(spark, docs):
    got = repeated_passages.remove_repeated_passages(spark, docs).collect()
    words = [WORD.findall(r.text or "") for r in got]
    windows = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    assert any(r.n_removed for r in got) and any(r.n_words and not r.n_removed for r in got)
    for row, w in zip(got, words, strict=True):
        gone = {j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(w), len(gone), kept)


def test_near_duplicates_equal_brute_force(docs):
    got = near_duplicates.near_duplicates(docs).collect()
    grams = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (WORD.findall(r.text or "") for r in got)]
    linked = lambda i, j: (got[i].text or "") == (got[j].text or "") or len(grams[i] & grams[j]) >= 0.8 * max(1, len(grams[i] | grams[j]))
    for i, row in enumerate(got):
        others = [j for j in range(len(got)) if j != i and linked(i, j)]
        assert row.n_links == len(others)
        assert all(got[j].class_id == row.class_id for j in others)
    assert near_duplicates.one_of_each_class(docs).count() == len({r.class_id for r in got})


def test_a_large_group_of_near_copies_is_compared_in_blocks(spark):
    base = prose(1, 200)
    rows = [(i, " ".join(base[:i % 190] + [f"w{i}"] + base[i % 190 + 1:])) for i in range(600)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.class_id for r in got}) == 1 and min(r.n_links for r in got) == 599


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, 201)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 200: 200, 201: 200}


def test_tokens_equal_the_reference_library(spark, texts):
    bpe = tokenizer(spark)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    some = [*texts, "don't I'LL", "a\x1c b\x85c", "aaaa" * 999, "<|endoftext|>"]
    ids = bpe.encode(pa.array(some))
    assert ids.to_pylist() == [library.encode_ordinary(t or "") for t in some]
    assert bpe.decode(ids).to_pylist() == [(t or "").encode() for t in some]


def test_piece_counts_equal_greedy_matching(texts):
    pieces = [b"a", b"b", b"ab", b"abc", b"bcd", b" a", b" ab", b" abcde", b" ", b"c", b"d", b"cdef", b"e"]
    automaton = piece_counts.piece_automaton(pieces)
    words = prose(5, 3000)

    def greedy(word: bytes) -> int:
        at = count = 0
        while at < len(word):
            at = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), -1)
            if at < 0:
                return 1  # no pieces cover the word
            count += 1
        return count

    assert automaton.count(find_words(pa.array([" ".join(words)]))).tolist() == [greedy(b" " + w.encode()) for w in words]


def test_benchmark_passages_are_found_and_clean_texts_left_alone(spark):
    items = [" ".join(prose(1000 + i, 40)) for i in range(20)] + ["", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    draw, rows = random.Random(2), []
    for i in range(200):
        words = items[i % 20].split()
        for _ in range(i % 4):
            words[draw.randrange(len(words))] = "edited"
        rows.append((i, " ".join(prose(i, 50) + words + prose(i + 500, 30)).upper()))
    rows += [(1000 + i, " ".join(prose(5000 + i, 200))) for i in range(100)] + [(2000 + i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    planted = {(i, i % 20) for i in range(200)}
    assert found <= planted and len(found) >= 0.98 * len(planted)
    assert decontamination.without_benchmark_passages(docs, benchmark).count() == len(rows) - len({i for i, _ in found})
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [5, 6, 8, 10, 12, 15, 20, 40])
def test_benchmark_passages_of_any_size_are_found_up_to_the_edit_limit(size):
    draw = random.Random(size)
    items = [" ".join(prose(9000 + 100 * size + i, size)) for i in range(40)]
    index = decontamination.index_items(items)

    def edited(item: str, places: list[int], kinds: str) -> str:
        letters = list(item)
        for at in places:
            kind = draw.choice(kinds)
            letters[at] = "" if kind == "-" else letters[at] + "z" if kind == "+" else "z"
        return "".join(letters)

    def found(changed: list[str]) -> float:
        texts = [" ".join([*prose(i, 31 + i % 7), text, *prose(i + 500, 30)]) for i, text in enumerate(changed)]
        plain = decontamination.PlainTexts.of(pa.array(texts))
        near = {(int(decontamination.np.searchsorted(plain.first, (a + b) // 2, side="right")) - 1, item) for item, a, b in index.candidates(plain)}
        return sum((i, i % len(items)) in near for i in range(len(texts))) / len(texts)

    limit = lambda item: int(0.2 * len(item))
    assert found(items) == 1
    assert found([edited(x, draw.sample(range(len(x)), limit(x)), "-+x") for x in items * 5]) >= 0.97
    one_a_word = [[draw.randrange(m.start(), m.end()) for m in re.finditer(r"\w+", x)][:limit(x)] for x in items * 5]
    assert found([edited(x, places, "x") for x, places in zip(items * 5, one_a_word, strict=True)]) >= 0.97


def test_short_benchmark_passages_in_other_scripts_and_at_the_ends_of_texts(spark):
    items = ["это короткий вопрос для проверки", "どの都市が日本の首都ですか", "a b", "what is the capital of this country"]
    texts = ["x. Это КОРОТКИЙ вопрос, для проверки", "どの都市が日本の首都でしたか。", "A, b", "what is the capitol of that country?", "nothing of the kind", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance) for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert got == {(i, j, decontamination.infix_distance(item, plain, 99)) for i, text in enumerate(texts) for j, item in enumerate(items)
                   for plain in [" ".join(re.findall(r"\w+", (text or "").lower()))] if decontamination.infix_distance(item, plain, 99) <= 0.2 * len(item)}


def test_infix_distance_equals_the_edit_table():
    draw = random.Random(1)
    for _ in range(500):
        item, text = ("".join(draw.choices("abc", k=draw.randint(0, 12))) for _ in range(2))
        column, best = list(range(len(item) + 1)), len(item)
        for letter in text:
            corner, column[0] = column[0], 0
            for i in range(1, len(item) + 1):
                corner, column[i] = column[i], min(column[i] + 1, column[i - 1] + 1, corner + (item[i - 1] != letter))
            best = min(best, column[-1])
        assert decontamination.infix_distance(item, text, 99) == best


def test_archives_round_trip(spark, scratch):
    pages = [(1, "u", "same"), (5, "v", "same"), (3, None, None), (4, "w", ""), (None, "x", "é<p>"), (5, "v", "same"), (6, "y", "z" * 200_000)]
    path = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    got = warc.read_archives(spark, path).collect()
    assert [r.error for r in got] == [None] * len(pages)
    kinds = Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in got)
    name = "<urn:page:{}>".format
    assert kinds == Counter({
        (name(1), "revisit", name(5), 4): 1, (name(5), "response", None, 4): 2, (name(3), "revisit", name(4), 0): 1,
        (name(4), "response", None, 0): 1, (name(""), "response", None, 5): 1, (name(6), "response", None, 200_000): 1,
    })


def test_broken_records_are_reported():
    good = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a:b>\r\nWARC-Date: x\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert "error" not in warc.parse_record(good)
    for broken in (good.replace(b"Length: 2", b"Length: 3"), good.replace(b"WARC-Date", b"Date"), good[5:], good[:-1], b""):
        assert warc.parse_record(broken)["error"]
    assert isinstance(list(warc.read_frames(memoryview(b"\x28\xb5\x2f\xfdjunk")))[-1], Exception)


def test_archives_keep_all_records_whatever_the_session_says(spark, scratch):
    """A session that limits records per file must not leave archives without their dictionary."""
    rows = [(i, f"u{i}", " ".join(prose(i, 60))) for i in range(300)]
    path = os.path.join(scratch, "archives")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    try:
        warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    got = {r.record_id: (r.error, bytes(r.payload).decode()) for r in warc.read_archives(spark, path).collect()}
    assert got == {f"<urn:page:{i}>": (None, html) for i, _, html in rows}


def test_only_http_records_have_http_headers():
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <a:b>\r\nWARC-Date: x\r\nContent-Type: {}\r\nContent-Length: {}\r\n\r\n"
    block = b"Server: a\r\n\r\nbody"
    record = lambda kind, content: warc.parse_record(head.format(kind, content, len(block)).encode() + block + b"\r\n\r\n")
    assert record("resource", "text/plain")["payload"] == block
    assert record("response", "application/http; msgtype=response")["payload"] == b"body"


def test_quality_scores_don_t_depend_on_other_rows(texts):
    draw = random.Random(9)
    model = quality_rules.QualityModel(quality_rules.np.random.RandomState(1).normal(size=(4, 1 << quality_rules.TABLE_BITS)), 1.0)

    def scores(some):
        words = find_words(pa.array(some, pa.string()))
        return model.score(words, quality_rules.hash_spans(words.data, words.start, words.end)).tolist()

    some = [t for t in texts if len(t or "") < 10_000]
    alone = {t: scores([t])[0] for t in some}
    for _ in range(3):
        draw.shuffle(some)
        assert scores(some) == pytest.approx([alone[t] for t in some], abs=1e-12)


@pytest.mark.parametrize("harmless,toxic,space", [("привет", "природа", " "), ("καλημέρα", "κακός", " "), ("天气", "天才", ""), ("ไทยดี", "ไทยร้าย", "")])
def test_toxic_words_are_told_from_those_with_the_same_start(spark, harmless, toxic, space):
    """The words stand in for toxic ones: all of these texts are made up."""
    draw, letters = random.Random(6), {" ": "бвгдежз", "": "山水火木金土日月"}[space]
    word = lambda: "".join(draw.choices(letters, k=3))
    rows = []
    for i in range(600):
        words = [word() for _ in range(30)]
        words[10:13] = [toxic if i % 4 == 0 else harmless] * 3
        rows.append((i, space.join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    held = docs.where(labelled.held_out("doc_id")).select("toxic", toxicity.toxicity(model, "text")["score"].alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in held) >= 0.97 * len(held)


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies. Accept all of them now, please.</div><article><header><h1>A &amp; B</h1></header>
    <p>First   part<br>of it, long enough to count. <p>Second <b>bold</b> part.<div class="ad">Buy this.</div><p>Short
    </article><aside>More like this, and a long sentence to tempt the reader.</aside><div id="comments"><p>Nice article, I liked it a lot.</p></div>
    <form>Sign up</form><footer>&copy; us"""
    assert html_text.main_text(page) == "A & B\nFirst part of it, long enough to count.\nSecond bold part.\nShort"
    assert [html_text.main_text(x) for x in (None, "", "<p", "<!-- x")] == [""] * 4


def test_main_text_inside_elements_that_look_like_boilerplate():
    story = "<h1>Title</h1><p>The first part of the story, long enough to count for something.</p><p>The second part of it, which is about as long as the first.</p>"
    text = re.sub("<[^>]*>", "\n", story).replace("\n\n", "\n").strip()
    side = "<div class='sidebar'><p>Other stories, and a long sentence to tempt the reader.</p></div>"
    comments = "<div id='comments'><article><p>" + "I liked this story a lot, and I will tell all my friends. " * 9 + "</p></article></div>"
    nav = "<nav><a href=/>Home</a></nav>"
    for body in (
        f"<div class='content-sidebar-wrap'><main>{story}</main>{side}</div>",
        f"<div class='page with-sidebar with-comments'><article>{story}<div class='ad'>Buy this very good thing today.</div></article>{side}{comments}</div>",
        f"<form id='aspnetForm'>{nav}<article>{story}</article>{side}{comments}</form>",
        f"<form>{nav}<div class='content-sidebar-wrap'><div>{story}</div>{side}</div></form>",
        f"<article>{story}</article><aside><article><p>Another story, of which this is the start.</p></article></aside>{comments}",
    ):
        assert html_text.main_text(f"<body>{nav}{body}<footer>&copy; us</footer>") == text


def test_article_text_that_looks_like_boilerplate():
    first, last = "The first part of the story, long enough to count.", "The last part of the story, about as long."
    for inside, text in (
        ("<p class='legal-analysis'>What the law says about it, in some detail.</p>", "What the law says about it, in some detail."),
        ("<div class='socialHistory'><p>Who lived here and when.</p></div>", "Who lived here and when."),
        ("<h2>Sources</h2><ul><li><a href=/a>A first source</a><li><a href=/b>Another one</a></ul>", "Sources\nA first source\nAnother one"),
        ("<p title=it's>Here an apostrophe stands in a bare value.</p><p>It's closed by nothing.</p>", "Here an apostrophe stands in a bare value.\nIt's closed by nothing."),
        ("<p title='a > b'>A quoted bracket.</p>", "A quoted bracket."),
        ("<div class='share-buttons'><p>Tell your friends about this story.</p></div><div class='ad slot-3'>Buy this now.</div>", ""),
    ):
        page = f"<body><nav><a href=/>Home</a></nav><article><p>{first}</p>{inside}<p>{last}</p></article><footer>&copy; us</footer>"
        assert html_text.main_text(page) == "\n".join(x for x in (first, text, last) if x)


def test_short_pages_without_an_article():
    page = "<body><nav><a href=/>Home</a><a href=/b>Shop</a></nav><h1>Opening hours</h1><p>Monday to Friday, nine to five.</p><footer>&copy; us</footer>"
    assert html_text.main_text(page) == "Opening hours\nMonday to Friday, nine to five."


def test_very_long_pages_take_time_in_proportion():
    draw = random.Random(1)
    part = lambda i: draw.choice([f"<div><p>Some more words to tell what part {i} of this page is about.</p></div>", "<div><span>a b c d e f g h i j k</span></div>", f"<div class='ad'>Buy {i}</div>", "<div><a href=/>More</a></div>"])
    page = "<body>" + "".join(map(part, range(50_000)))
    began = time.process_time()
    assert html_text.main_text(page).count("\n") > 5_000
    assert time.process_time() - began < 30


def test_minimum_cut_equals_trying_all_labellings():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randint(1, 7)
        scores = [draw.uniform(-3, 3) for _ in range(n)]
        ties = [(i, j, draw.uniform(0, 2)) for i in range(n) for j in range(i) if draw.random() < 0.5]
        cost = lambda x: sum(abs(s) for s, keep in zip(scores, x) if (s > 0) != keep) + sum(w for a, b, w in ties if x[a] != x[b])
        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(html_text.minimum_cut(scores, ties)) == pytest.approx(best)


def test_maximal_segments_equal_the_recursive_definition():
    def recursive(scores, begin, end):
        spans = [(sum(scores[i:j]), -(j - i), -i, j) for i in range(begin, end) for j in range(i + 1, end + 1)]
        best = max(spans, default=(0,))
        if best[0] <= 0:
            return []
        i, j = -best[2], best[3]
        return [*recursive(scores, begin, i), (i, j), *recursive(scores, j, end)]

    draw = random.Random(3)
    for _ in range(200):
        scores = [draw.uniform(-2, 2) for _ in range(draw.randint(0, 14))]
        sums = [0.0]
        for s in scores:
            sums.append(sums[-1] + s)
        rises = quality_rules.np.array([i for i, s in enumerate(scores) if s > 0], int)
        assert toxicity.maximal_segments(rises, quality_rules.np.array(sums)) == recursive(scores, 0, len(scores))


def test_classifiers_on_held_out_texts(spark):
    draw, rows, labels = random.Random(5), [], []
    for i in range(1500):
        words, good, toxic = prose(i, 60), i % 3 > 0, i % 5 == 0
        if toxic:
            words[10:12] = [draw.choice(["vileword", "nastyword", "foulword"]), "nastyword"]
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words])))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows + [(None, None), (9999, "")], "doc_id long, text string")
    marked = spark.createDataFrame(labels + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    tests = {
        "quality": [compression_quality.quality_score(compression_quality.fit_compression_model(docs, marked), "text") >= 0.3,
                    quality_rules.quality_verdict(quality_rules.fit_quality_model(docs, marked), "text")["kept"]],
        "toxic": [toxicity.toxicity(toxicity.fit_toxicity_model(docs, marked), "text")["score"] >= 0.5],
    }
    for label, verdicts in tests.items():
        for verdict in verdicts:
            scored = docs.select("doc_id", verdict.alias("v"))
            assert scored.count() == len(rows) + 2
            held = scored.join(marked, "doc_id").where((F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & F.col(label).isNotNull())
            assert held.select(F.avg((F.col("v") == F.col(label).cast("boolean")).cast("int"))).first()[0] > 0.95


def test_the_quality_fit_reads_long_texts_to_their_end(spark):
    rows = [(i, " ".join(prose(i, 1200) + (["BAD!!"] * 1200 if i % 2 else prose(i + 5000, 1200)))) for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, "short one"), (61, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(62)], "doc_id long, quality int")
    sample, classes, _ = labelled.sample_labelled(docs, labels, "quality", 100, 4096, quality_rules.PIECES)
    assert all(("BAD!!" in text) == (good == 0) for text, good in zip(sample, classes, strict=True))
    assert max(map(len, sample)) <= 4096 and {len(x) for x in sample} & {9, 4095, 4096}
    model = quality_rules.fit_quality_model(docs, labels)
    good = {r.doc_id: r.good for r in docs.select("doc_id", quality_rules.quality_verdict(model, "text")["good"].alias("good")).where("doc_id < 60").collect()}
    assert all((p > 0.5) == (i % 2 == 0) for i, p in good.items())


def test_rule_counts_equal_brute_force(texts):
    some = [*texts, "a b\na b\n \n a b\nc", "one two three four five six one two three four five", "x|y <b> #1\r\n"]
    for text in some[:-6] + some[-3:]:
        words = find_words(pa.array([text], pa.string()))
        counts = quality_rules.count_for_rules(words, quality_rules.hash_spans(words.data, words.start, words.end))
        w, seen, repeated = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert [int(x[0]) for x in counts.values()] == [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    marked = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert repeated_passages.remove_repeated_passages(spark, none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert none.select(compression_quality.quality_score(compression_quality.fit_compression_model(none, marked), "text")).count() == 0
    assert docs.select(quality_rules.quality_verdict(quality_rules.fit_quality_model(docs, marked), "text")["good"].alias("g")).where("g < 0.9").count() == 0
    assert docs.select(toxicity.toxicity(toxicity.fit_toxicity_model(docs, marked), "text")["score"].alias("s")).where("s > 0.1").count() == 0
