"""Reference SQL (DuckDB) for the temperature reports, used to test them."""

from millrace.plans.feeds_sql import WEATHER_CTES, exact_mean, ratio_exact, with_ctes

_W = with_ctes(WEATHER_CTES)
_MEAN = exact_mean("temperature", "temperature_exact")
_SURVIVOR = "{'line': line, 'file_name': file_name, 'line_no': line_no, 'received_at': received_at}"

READ_TEMPERATURE_LINES_SQL = _W + """
SELECT file_name, line_no, received_at, year_text, temperature, city, country, line FROM temperature_rows"""

INGEST_WEATHER_TABLE_SQL = _W + """
SELECT file_name, received_at, line_no, date, temperature, uncertainty, city, country, latitude, longitude, line
FROM readings"""

YEARLY_MEAN_TEMPERATURE_SQL = _W + f"""
SELECT year, {_MEAN} AS avg_temperature FROM int_year_readings GROUP BY year"""

YEARLY_MEAN_TEMPERATURE_TEXT_YEAR_SQL = _W + f"""
SELECT year_text AS year, {_MEAN} AS avg_temperature FROM readings GROUP BY year_text"""

YEARLY_MEAN_TEMPERATURE_IN_PORTUGAL_SQL = _W + f"""
SELECT year_text AS year, {_MEAN} AS avg_temperature FROM readings WHERE country = 'Portugal' GROUP BY year_text"""

YEARLY_MEAN_TEMPERATURE_BY_COUNTRY_SQL = _W + f"""
SELECT country, year_text AS year, {_MEAN} AS avg_temperature FROM readings GROUP BY country, year_text"""

READING_COUNT_BY_COUNTRY_YEAR_SQL = _W + """
SELECT country, year_text AS year, count(*) AS readings FROM readings GROUP BY country, year_text"""

TEMPERATURE_EXTREMES_BY_COUNTRY_SQL = _W + f"""
SELECT country, count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       {_MEAN} AS avg_temperature
FROM readings GROUP BY country"""

DECADE_MEAN_TEMPERATURE_BY_COUNTRY_SQL = _W + f"""
SELECT country, CAST(year - ((year % 10) + 10) % 10 AS INTEGER) AS decade, {_MEAN} AS avg_temperature
FROM int_year_readings GROUP BY country, 2"""

_COUNTRY_YEAR_MEANS = _W + f"""
SELECT country, year, {_MEAN} AS avg_temperature FROM int_year_readings GROUP BY country, year"""

HOTTEST_YEAR_BY_COUNTRY_SQL = f"""
SELECT country, b.year AS year, -b.neg AS avg_temperature
FROM (SELECT country, min({{'neg': -avg_temperature, 'year': year}}) AS b
      FROM ({_COUNTRY_YEAR_MEANS}) GROUP BY country)"""

MOVING_AVERAGE_YEARLY_TEMPERATURE_SQL = f"""
SELECT country, year, avg_temperature,
       CAST(CAST(sum(e) OVER w AS VARCHAR) AS DOUBLE) / CAST(count(*) OVER w AS DOUBLE) AS moving_avg,
       CAST(count(*) OVER w AS INTEGER) AS years_used
FROM (SELECT *, {ratio_exact('avg_temperature')} AS e FROM ({_COUNTRY_YEAR_MEANS}))
WINDOW w AS (PARTITION BY country ORDER BY year RANGE BETWEEN 9 PRECEDING AND CURRENT ROW)"""

_SURVIVORS = _W + f"""
SELECT temperature, min({_SURVIVOR}) AS s FROM readings GROUP BY temperature"""

HOTTEST_READINGS_SQL = f"""
SELECT temperature, s.line AS line, s.file_name AS file_name, s.line_no AS line_no
FROM ({_SURVIVORS}) ORDER BY temperature DESC LIMIT 10"""

HOTTEST_READINGS_IN_PORTUGAL_SQL = _W + f"""
SELECT temperature, s.line AS line, s.file_name AS file_name, s.line_no AS line_no
FROM (SELECT temperature, min({_SURVIVOR}) AS s FROM readings WHERE country = 'Portugal' GROUP BY temperature)
ORDER BY temperature DESC LIMIT 10"""

EXPORT_HOTTEST_READINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY temperature DESC) AS INTEGER) AS rank, s.line AS line
FROM ({_SURVIVORS}) ORDER BY temperature DESC LIMIT 10"""

COLDEST_READINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY temperature) AS INTEGER) AS rank, temperature, s.line AS line
FROM ({_SURVIVORS}) ORDER BY temperature LIMIT 10"""

HOTTEST_READINGS_BY_COUNTRY_SQL = _W + f"""
SELECT country, rank, temperature, line FROM (
  SELECT country, temperature, s.line AS line,
         CAST(row_number() OVER (PARTITION BY country ORDER BY temperature DESC) AS INTEGER) AS rank
  FROM (SELECT country, temperature, min({_SURVIVOR}) AS s FROM readings GROUP BY country, temperature))
WHERE rank <= 10"""

HOTTEST_READING_BY_YEAR_SQL = _W + """
SELECT year, -b.neg AS temperature, b.country AS country, b.city AS city, b.line AS line
FROM (SELECT year, min({'neg': -temperature, 'line': line, 'file_name': file_name, 'line_no': line_no,
                        'received_at': received_at, 'country': country, 'city': city}) AS b
      FROM int_year_readings GROUP BY year)"""

TEMPERATURE_ANOMALIES_SQL = _W + f"""
, monthly AS (
  SELECT *, CAST(substr(date, 6, 2) AS INTEGER) AS month,
         temperature * temperature AS sq, temperature_exact * temperature_exact AS sq_exact
  FROM readings WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), base AS (
  SELECT country, city, month, n,
         s / n AS mean,
         CASE WHEN lo = hi THEN 0.0 ELSE sqrt(greatest(ss / n - (s / n) * (s / n), 0.0)) END AS std
  FROM (SELECT country, city, month, CAST(count(*) AS DOUBLE) AS n, min(temperature) AS lo, max(temperature) AS hi,
               COALESCE(CAST(CAST(sum(temperature_exact) AS VARCHAR) AS DOUBLE), 0.0)
                 + COALESCE(sum(CASE WHEN temperature_exact IS NULL THEN temperature END), 0.0) AS s,
               COALESCE(CAST(CAST(sum(sq_exact) AS VARCHAR) AS DOUBLE), 0.0)
                 + COALESCE(sum(CASE WHEN sq_exact IS NULL THEN sq END), 0.0) AS ss
        FROM monthly GROUP BY country, city, month)
)
SELECT m.file_name, m.received_at, m.line_no, m.country, m.city, m.month, m.temperature,
       (m.temperature - b.mean) / b.std AS z
FROM monthly m JOIN base b ON m.country = b.country AND m.city = b.city AND m.month = b.month
WHERE b.std > 0 AND abs(m.temperature - b.mean) > 3 * b.std"""

# Coordinates such as '41.23N' / '8.61W': degrees, negative for S and W.
_COORDINATE = r"^[\x00-\x20]*([0-9]+(?:\.[0-9]+)?)([NSEWnsew])[\x00-\x20]*$"


def _degrees(col: str, as_type: str = "DOUBLE") -> str:
    value = f"TRY_CAST(NULLIF(regexp_extract({col}, '{_COORDINATE}', 1), '') AS {as_type})"
    hemi = f"upper(regexp_extract({col}, '{_COORDINATE}', 2))"
    return f"CASE WHEN {hemi} IN ('S', 'W') THEN -{value} ELSE {value} END"


CITY_CLIMATE_SQL = _W + f"""
SELECT country, city, {exact_mean('lat', 'lat_exact')} AS latitude, {exact_mean('lon', 'lon_exact')} AS longitude,
       {_MEAN} AS avg_temperature, count(*) AS readings
FROM (SELECT *, {_degrees('latitude')} AS lat, {_degrees('longitude')} AS lon,
             {_degrees('latitude', 'DECIMAL(38,10)')} AS lat_exact, {_degrees('longitude', 'DECIMAL(38,10)')} AS lon_exact
      FROM readings)
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY country, city"""

EXACT_MEDIAN_TEMPERATURE_BY_COUNTRY_SQL = _W + """
SELECT country, count(*) AS readings, median(temperature) AS median_temperature FROM readings GROUP BY country"""
