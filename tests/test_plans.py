"""Plan shapes that matter at scale."""

from __future__ import annotations

from millrace import jobs
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_country_top_n_limits_before_shuffle(spark):
    df = jobs.hottest_readings_by_country(spark, data_dir("sf0.01"))
    df.collect()
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in physical and "Partial" in physical
    assert "partial_min" in physical


def test_only_the_fold_uses_python(spark):
    for name in ("word_count", "hottest_readings", "revenue_by_country", "rejected_sales_lines"):
        physical = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert "ArrowEvalPython" not in physical and "BatchEvalPython" not in physical
    assert "ArrowEvalPython" in plan(jobs.word_count_folded(spark, data_dir("sf0.01")))
