"""Reference SQL (DuckDB) for validating and running report requests."""

from millrace.plans.feeds_sql import INTEGER_FIELD, WEATHER_CTES, exact_mean, with_ctes

VALID_REQUESTS = f"""
valid_requests AS (
  SELECT request_id, job, country,
         CASE WHEN country IS NULL THEN 'missing_country'
              WHEN job = 'hottest_readings_in_country' AND n_parsed IS NULL THEN 'bad_n'
              ELSE 'ok' END AS status,
         CASE WHEN country IS NOT NULL AND job = 'hottest_readings_in_country' THEN n_parsed END AS n_value
  FROM (SELECT *, TRY_CAST(regexp_extract(n, '{INTEGER_FIELD}', 1) AS INTEGER) AS n_parsed FROM report_requests)
)"""

VALIDATE_REPORT_REQUESTS_SQL = with_ctes(VALID_REQUESTS) + """
SELECT request_id, job, status, n_value FROM valid_requests"""

RUN_REPORT_REQUESTS_SQL = with_ctes(VALID_REQUESTS, WEATHER_CTES) + f"""
SELECT r.request_id, y.year, y.avg_temperature, CAST(NULL AS INTEGER) AS rank,
       CAST(NULL AS DOUBLE) AS temperature, CAST(NULL AS VARCHAR) AS line
FROM valid_requests r
JOIN (SELECT country, year_text AS year, {exact_mean('temperature', 'temperature_exact')} AS avg_temperature
      FROM readings GROUP BY country, year_text) y ON y.country = r.country
WHERE r.status = 'ok' AND r.job = 'yearly_mean_temperature_in_country'
UNION ALL
SELECT r.request_id, NULL, NULL, t.rank, t.temperature, t.line
FROM valid_requests r
JOIN (SELECT country, temperature, s.line AS line,
             CAST(row_number() OVER (PARTITION BY country ORDER BY temperature DESC) AS INTEGER) AS rank
      FROM (SELECT country, temperature,
                   min({{'line': line, 'file_name': file_name, 'line_no': line_no, 'received_at': received_at}}) AS s
            FROM readings GROUP BY country, temperature)) t
  ON t.country = r.country AND t.rank <= r.n_value
WHERE r.status = 'ok' AND r.job = 'hottest_readings_in_country'"""
