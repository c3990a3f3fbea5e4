"""Reference SQL (DuckDB) for the data-quality reports, used to test them."""

from millrace.plans.feeds_sql import SALES_CTES, WEATHER_CTES, with_ctes

REJECTED_SALES_LINES_SQL = with_ctes(SALES_CTES) + """
SELECT file_name, received_at, line_no, line, reason FROM sales_parsed WHERE reason IS NOT NULL"""

REJECTED_WEATHER_LINES_SQL = with_ctes(WEATHER_CTES) + """
SELECT file_name, received_at, line_no, line, reason FROM weather_parsed WHERE reason IS NOT NULL"""

SALES_FIELD_COUNT_PROFILE_SQL = with_ctes(SALES_CTES) + """
SELECT CAST(field_count AS INTEGER) AS field_count, count(*) AS line_count FROM sales_parsed GROUP BY field_count"""

SALES_QUALITY_BY_FILE_SQL = with_ctes(SALES_CTES) + """
SELECT file_name, received_at, count(*) AS total_lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count,
       count(*) FILTER (WHERE reason = 'empty_value') AS empty_value,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number
FROM sales_parsed GROUP BY file_name, received_at"""

DEDUPE_SALES_DELIVERIES_SQL = """
SELECT f.file_name, f.line_no, f.line, f.received_at
FROM retail_feed f
JOIN (SELECT file_name, min(received_at) AS first FROM retail_feed GROUP BY file_name) d
  ON d.file_name = f.file_name AND d.first = f.received_at"""

COUNTRY_SPELLING_VARIANTS_SQL = with_ctes(SALES_CTES, WEATHER_CTES) + r"""
, spellings AS (
  SELECT source, spelling, count(*) AS occurrences FROM (
    SELECT 'sales' AS source, country AS spelling FROM sales_rows
    UNION ALL SELECT 'weather', country FROM temperature_rows)
  GROUP BY source, spelling
), folded AS (
  SELECT *, lower(regexp_replace(spelling, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS folded FROM spellings
)
SELECT source, spelling, folded, occurrences FROM (
  SELECT *, count(*) OVER (PARTITION BY source, folded) AS n FROM folded) WHERE n >= 2"""

REPEATED_LINE_REPORT_SQL = """
SELECT f.file_name, f.received_at, f.line_no, f.line
FROM retail_feed f
WHERE EXISTS (SELECT 1 FROM retail_feed p
              WHERE p.file_name = f.file_name AND p.received_at = f.received_at
                AND p.line_no = f.line_no - 1 AND p.line = f.line)"""
