"""The command line: raw files in, a new folder of report lines out."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from millrace.cli import REPORTS, main
from tests.test_sales import EDGE as SALES
from tests.test_sinks import read_text
from tests.test_temperatures import EDGE as READINGS


def landed(scratch, name, lines):
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    with open(os.path.join(folder, "batch-000000001.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_sales_and_price_pipeline(spark, scratch):
    sales_in = landed(scratch, "sales", SALES)
    main(["revenue-by-country", sales_in, os.path.join(scratch, "rev")], spark)
    assert read_text(os.path.join(scratch, "rev")) == [
        "Brazil\t550.0", "Chile\t40.0", "Peru\t60.0", "Portugal\t1200.0", "Spain\t0.0"]
    main(["avg-price-by-product-country", sales_in, os.path.join(scratch, "prices")], spark)
    main(["priciest-country-by-product", os.path.join(scratch, "prices"), os.path.join(scratch, "best")], spark)
    assert "Dome\tBrazil-30.0" in read_text(os.path.join(scratch, "best"))
    with pytest.raises(AnalysisException):
        main(["revenue-by-country", sales_in, os.path.join(scratch, "rev")], spark)


def test_temperature_reports(spark, scratch):
    weather_in = landed(scratch, "weather", READINGS)
    main(["yearly-mean-temperature-in-country", weather_in, os.path.join(scratch, "pt"), "Portugal"], spark)
    assert read_text(os.path.join(scratch, "pt")) == ["1900\t15.0", "1901\t13.0", "unknown\t5.0"]
    main(["hottest-readings-in-country", weather_in, os.path.join(scratch, "hot"), "Portugal", "2"], spark)
    assert [ln.split(",")[3] for ln in read_text(os.path.join(scratch, "hot"))] == ["Beja", "Porto"]
    main(["hottest-readings", weather_in, os.path.join(scratch, "hot10")], spark)
    assert len(read_text(os.path.join(scratch, "hot10"))) == 7


def test_word_count(spark, scratch):
    text_in = landed(scratch, "text", ["a b a", "", "b\tc"])
    main(["word-count", text_in, os.path.join(scratch, "wc")], spark)
    assert read_text(os.path.join(scratch, "wc")) == ["a\t2", "b\t2", "c\t1"]
    assert len(REPORTS) == 13
