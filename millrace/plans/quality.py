"""Data-quality reports: rejected lines, field-count drift, deliveries, spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import parse_double
from millrace.sources.prices import parse_price_lines
from millrace.sources.sales import BAD_NUMBER, EMPTY_VALUE, FIELD_COUNT, SALES_FIELD_COUNT, parse_sales_lines, sales_rows
from millrace.sources.weather import parse_temperature_lines, temperature_rows

REJECT_COLUMNS = ("file_name", "received_at", "line_no", "line", "reason")


def rejected_sales_lines(feed: DataFrame) -> DataFrame:
    """Every sales line the price reports cannot use, with the first failing check."""
    return parse_sales_lines(feed).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def rejected_weather_lines(feed: DataFrame) -> DataFrame:
    """Every temperature line without a usable temperature, with the reason."""
    return parse_temperature_lines(feed).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def rejected_price_lines(feed: DataFrame) -> DataFrame:
    """Every saved price line without a usable key or price, with the reason."""
    return parse_price_lines(feed).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def sales_field_count_profile(feed: DataFrame) -> DataFrame:
    """How many sales lines have each field count (empty lines have 0)."""
    counts = parse_sales_lines(feed).groupBy("field_count").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.select(F.col("field_count").cast("int"), "line_count")


def sales_quality_by_file(feed: DataFrame) -> DataFrame:
    """Per delivery: lines, accepted lines and rejected lines by reason."""
    parsed = parse_sales_lines(feed)
    reason = F.col("reason")
    return parsed.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.count_if(reason == FIELD_COUNT).alias("field_count"),
        F.count_if(reason == EMPTY_VALUE).alias("empty_value"),
        F.count_if(reason == BAD_NUMBER).alias("bad_number"),
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Rows of each file's earliest delivery; later re-deliveries are dropped whole.

    The earliest arrival per file is a partial/final aggregate; rows are kept by
    an equi-join on (file_name, received_at), which adaptive execution splits
    when one file is much larger than the rest.
    """
    first = feed.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return feed.join(first, ["file_name", "received_at"], "left_semi")


def dedupe_sales_deliveries(feed: DataFrame) -> DataFrame:
    """The retail feed with only the first delivery of every file."""
    return first_deliveries(feed).select("file_name", "line_no", "line", "received_at")


def repeated_lines(feed: DataFrame) -> DataFrame:
    """Lines identical to the line just before them in the same delivery.

    Written as a semi-join of every line with its predecessor on (file,
    arrival, line number - 1, line text) rather than a window over each
    delivery, so a delivery holding a large share of the rows is spread over
    many tasks; copies of a row are kept as rows, never multiplied.
    """
    previous = feed.select(
        "file_name", "received_at", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_previous")
    )
    repeats = feed.join(
        previous,
        (feed.file_name == previous.file_name) & (feed.received_at == previous.received_at)
        & (feed.line_no == previous.line_no) & (feed.line == previous._previous),
        "left_semi",
    )
    return repeats.select("file_name", "received_at", "line_no", "line")


def repeated_line_report(feed: DataFrame) -> DataFrame:
    """Sales lines that repeat the line before them, to tell entry repeats from sales."""
    return repeated_lines(feed)


# Surrounding white space for folding: every character up to U+0020.
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def country_spelling_variants(sales_feed: DataFrame, weather_feed: DataFrame) -> DataFrame:
    """Country spellings that differ only by case or surrounding white space.

    Spellings are counted per source first; the folded groups are then formed
    over the distinct spellings only, so the window never sees raw rows.
    """
    sales = sales_rows(sales_feed).select(F.lit("sales").alias("source"), F.col("country").alias("spelling"))
    weather = temperature_rows(weather_feed).select(F.lit("weather").alias("source"), F.col("country").alias("spelling"))
    spellings = sales.unionByName(weather).groupBy("source", "spelling").agg(F.count(F.lit(1)).alias("occurrences"))
    folded = spellings.withColumn("folded", F.lower(F.regexp_replace("spelling", _TRIM, "")))
    w = Window.partitionBy("source", "folded")
    variants = folded.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2)
    return variants.select("source", "spelling", "folded", "occurrences")


# A field of a line in which commas after an odd number of double quotes don't separate; the line starts with an extra comma.
_QUOTED_FIELD = r',([^",]*+(?:"[^"]*+(?:"|\z)[^",]*+)*+)'


def revenue_reconciliation_by_country(feed: DataFrame) -> DataFrame:
    """From each country's reported revenue to its clean revenue.

    Reported lines are those the revenue reports use. Files delivered again are taken
    off; lines the reports lose to commas in quotes or to an empty last field are
    added, from first deliveries only.
    Countries are trimmed and lower-cased. Lines are summed up per delivery before
    they meet the first delivery of their file.
    """
    lines = parse_sales_lines(feed).select("file_name", "received_at", "line", "country", "revenue")
    parts = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_QUOTED_FIELD), 1)
    quoted = F.when(F.col("revenue").isNull(), parts)
    quoted = F.when(F.size(quoted) == SALES_FIELD_COUNT, quoted)
    read = lines.withColumn("quoted", quoted).withColumn("recovered", parse_double(F.get("quoted", F.lit(8))))
    usable = read.where(F.col("revenue").isNotNull() | F.col("recovered").isNotNull())
    country = F.lower(F.regexp_replace(F.when(F.col("revenue").isNotNull(), F.col("country")).otherwise(F.get("quoted", F.lit(0))), _TRIM, ""))
    sums = usable.groupBy("file_name", "received_at", country.alias("country")).agg(F.sum("revenue").alias("reported"), F.sum("recovered").alias("recovered"))
    first = feed.groupBy("file_name").agg(F.min("received_at").alias("first_at"))
    again = F.col("received_at") > F.col("first_at")
    amount = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    totals = sums.join(first, "file_name").where(F.col("reported").isNotNull() | ~again).groupBy("country").agg(
        amount(F.col("reported")).alias("reported"), amount(F.when(again, F.col("reported"))).alias("redelivered"),
        amount(F.when(~again, F.col("recovered"))).alias("recovered"),
    )
    rounded = lambda value: F.round(value, 6) + F.lit(0.0)
    return totals.select(
        "country", rounded(F.col("reported")).alias("reported_revenue"), rounded(F.col("redelivered")).alias("redelivered_revenue"),
        rounded(F.col("recovered")).alias("recovered_revenue"),
        rounded(F.col("reported") - F.col("redelivered") + F.col("recovered")).alias("clean_revenue"),
    )
