"""Reports leave their text file, and ingests their counts, below the checkpoint folder."""

from __future__ import annotations

import glob
import os

import pytest

from millrace import jobs
from millrace.session import checkpoint_root
from tests.conftest import data_dir

KEYED = {
    "word_count": lambda r: f"{r.word}\t{r['count']}",
    "revenue_by_country": lambda r: f"{r.country}\t{r.total_revenue}",
    "revenue_by_country_year": lambda r: f"{r.country}-{r.year}\t{r.total_revenue}",
    "avg_price_by_country": lambda r: f"{r.country}\t{r.avg_price}",
    "avg_price_by_product_country": lambda r: f"{r.product}-{r.country}\t{r.avg_price}",
    "mean_row_price_by_country": lambda r: f"{r.country}\t{r.mean_row_price}",
    "priciest_country_by_product": lambda r: f"{r.product}\t{r.country}-{r.avg_price}",
    "priciest_country_by_product_from_sales": lambda r: f"{r.product}\t{r.country}-{r.avg_price}",
    "yearly_mean_temperature": lambda r: f"{r.year}\t{r.avg_temperature}",
    "yearly_mean_temperature_text_year": lambda r: f"{r.year}\t{r.avg_temperature}",
    "yearly_mean_temperature_in_country": lambda r: f"{r.year}\t{r.avg_temperature}",
    "hottest_readings": lambda r: r.line,
    "hottest_readings_in_country": lambda r: r.line,
}


def written(spark, name: str) -> list[str]:
    """The lines of the newest file of a report, in file order."""
    newest = max(glob.glob(os.path.join(checkpoint_root(spark).removeprefix("file:"), name, "*")), key=os.path.getmtime)
    files = sorted(glob.glob(os.path.join(newest, "part-*")))
    return [line for f in files for line in open(f, encoding="utf-8", newline="\n").read().split("\n")[:-1]]


def key(line: str) -> tuple:
    name, value = line.removesuffix("None").rsplit("\t", 1)
    number = value.rsplit("-", 1)[-1]
    return name, value.removesuffix(number), float(number or 0)


@pytest.mark.parametrize("name", sorted(KEYED))
def test_reports_write_their_lines(spark, name):
    rows = getattr(jobs, name)(spark, data_dir("sf0.001")).collect()
    lines = written(spark, name)
    assert rows
    if name.startswith("hottest"):
        assert lines == [r.line for r in sorted(rows, key=lambda r: -r.temperature)]
    else:
        assert sorted(map(key, lines)) == sorted(key(KEYED[name](r)) for r in rows)


def test_ingests_write_their_counts(spark):
    for job, table in ((jobs.ingest_sales_table, "sales_table"), (jobs.ingest_weather_table, "weather_table")):
        accepted = job(spark, data_dir("sf0.001")).count()
        newest = max(glob.glob(os.path.join(checkpoint_root(spark).removeprefix("file:"), table, "*")), key=os.path.getmtime)
        counts = spark.read.json(os.path.join(newest, "counts")).first()
        assert counts.accepted == accepted and counts.quarantined == spark.read.parquet(os.path.join(newest, "quarantine")).count()


def test_results_of_requests_are_read_from_one_table(spark):
    results = jobs.run_report_requests(spark, data_dir("sf0.001"))
    newest = max(glob.glob(os.path.join(checkpoint_root(spark).removeprefix("file:"), "request_results", "*")), key=os.path.getmtime)
    separate = spark.read.schema(results.schema).parquet(newest).select(*results.columns)
    requests = {f.request_id for f in results.select("request_id").distinct().collect()}
    assert {f"request={r}" for r in requests} == {f for f in os.listdir(newest) if f.startswith("request=")}
    assert sorted(map(str, results.collect())) == sorted(map(str, separate.collect()))
    assert len(results.inputFiles()) < len(requests)
