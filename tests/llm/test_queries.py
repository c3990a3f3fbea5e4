"""Every query over a folder of tables, and the corpus pipeline, on small tables with odd rows and on empty ones."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from millrace.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
#: Queries with one row for each row of a table.
WHOLE = {
    "archived_pages": "pages", "page_texts": "pages", "encoded_documents": "documents", "document_piece_counts": "documents",
    "compression_scores": "documents", "quality_verdicts": "documents", "toxicity_scores": "documents", "texts_without_repeats": "documents",
    "texts_without_repeated_strings": "documents", "duplicate_classes": "documents",
}
OTHERS = ["benchmark_leaks", "whitened_embeddings", "document_collocations"]


def made_up(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    item, text = made_up(900, 30), [made_up(i, 80) for i in range(60)]
    text[1], text[2], text[3], text[4] = text[0], f"{text[5]} {item}", None, ""
    rows = {
        "documents": [(i, t, [None, "en"][i % 2], "web", len(t or "")) for i, t in enumerate(text)],
        "labels": [(i, int(i % 3 > 0), int(i % 7 == 0)) for i in range(40)] + [(50, None, None)],
        "pages": [(i, None, t and f"<article><p>{t}</p></article>") for i, t in enumerate(text)],
        "benchmark": [(1, item), (2, None)],
        "embeddings": [(i, None if i == 3 else [random.Random(i * 9 + k).uniform(-1, 1) for k in range(20)], i) for i in range(50)],
    }
    root = tmp_path_factory.mktemp("tables")
    for kind in ("some", "none"):
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows[name] if kind == "some" else [], schema).write.parquet(str(root / kind / f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", [*WHOLE, *OTHERS])
def test_queries_on_small_and_empty_tables(spark, tables, name):
    got = getattr(queries, name)(spark, str(tables / "some")).count()
    if name in WHOLE:
        assert got == 60
    elif name != "document_collocations":
        assert got == {"benchmark_leaks": 1, "whitened_embeddings": 49 * 16}[name]
    assert getattr(queries, name)(spark, str(tables / "none")).count() == 0


def test_the_pipeline_keeps_clean_documents(spark, tables):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tables / "some")).collect()}
    assert len(kept & {0, 1}) <= 1 and not kept & {2, 3, 4}
    assert corpus_pipeline.run(spark, str(tables / "none")).count() == 0
    assert os.path.basename(corpus_pipeline.__file__) == "corpus_pipeline.py"
