"""Reference SQL (DuckDB) for the feed parsing rules, shared by the report SQL.

Each constant is a list of common table expressions over the landed tables,
registered as views under their own names. The rules are the ones in
``millrace.sources``: split after removing trailing separators, 11 / 7 / 2
fields, numbers as finite decimals with optional suffix, exact decimal twins.
Decimal sums become doubles through their text, which rounds once.
"""

# A numeric field: padding, the number, an optional type suffix.
NUMBER_FIELD = r"^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$"
INTEGER_FIELD = r"^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$"


def finite_double(text: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) + 0.0 END"


def exact_decimal(text: str, value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e15 THEN TRY_CAST({text} AS DECIMAL(38,10)) END"


def exact_sum(value: str, exact: str) -> str:
    return (
        f"CASE WHEN count({value}) > 0 THEN "
        f"COALESCE(CAST(CAST(sum({exact}) AS VARCHAR) AS DOUBLE), 0.0) "
        f"+ COALESCE(sum(CASE WHEN {exact} IS NULL THEN {value} END), 0.0) END"
    )


def exact_mean(value: str, exact: str) -> str:
    return f"({exact_sum(value, exact)}) / CAST(count({value}) AS DOUBLE)"


def ratio_exact(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e15 THEN TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(38,18)) END"


def _split(table: str, sep_sql: str, sep_re: str) -> str:
    return f"""
  SELECT file_name, line_no, received_at, line,
         CASE WHEN stripped = '' THEN 0 ELSE len(string_split(stripped, {sep_sql})) END AS field_count,
         string_split(stripped, {sep_sql}) AS parts
  FROM (SELECT *, regexp_replace(line, '{sep_re}+$', '') AS stripped FROM {table})"""


SALES_CTES = f"""
sales_split AS ({_split('retail_feed', "','", ',')}
),
sales_fields AS (
  SELECT file_name, line_no, received_at, line, field_count,
         CASE WHEN field_count = 11 THEN parts[1] END AS country,
         CASE WHEN field_count = 11 THEN parts[2] END AS order_method,
         CASE WHEN field_count = 11 THEN parts[3] END AS retailer_type,
         CASE WHEN field_count = 11 THEN parts[4] END AS product_line,
         CASE WHEN field_count = 11 THEN parts[5] END AS product_type,
         CASE WHEN field_count = 11 THEN parts[6] END AS product,
         CASE WHEN field_count = 11 THEN parts[7] END AS year,
         CASE WHEN field_count = 11 THEN parts[8] END AS quarter,
         CASE WHEN field_count = 11 THEN parts[11] END AS gross_margin,
         CASE WHEN field_count = 11 THEN parts[9] END AS revenue_field,
         CASE WHEN field_count = 11 THEN parts[10] END AS quantity_field,
         regexp_extract(CASE WHEN field_count = 11 THEN parts[9] END, '{NUMBER_FIELD}', 1) AS revenue_text,
         regexp_extract(CASE WHEN field_count = 11 THEN parts[10] END, '{NUMBER_FIELD}', 1) AS quantity_text
  FROM sales_split
),
sales_parsed AS (
  SELECT *,
         {exact_decimal('revenue_text', 'revenue')} AS revenue_exact,
         {exact_decimal('quantity_text', 'quantity')} AS quantity_exact,
         CASE WHEN field_count <> 11 THEN 'field_count'
              WHEN revenue_field = '' THEN 'empty_value'
              WHEN revenue IS NULL THEN 'bad_number'
              WHEN quantity_field = '' THEN 'empty_value'
              WHEN quantity IS NULL THEN 'bad_number' END AS reason
  FROM (SELECT *, {finite_double('revenue_text')} AS revenue, {finite_double('quantity_text')} AS quantity
        FROM sales_fields)
),
sales_rows AS (SELECT * FROM sales_parsed WHERE field_count = 11),
revenue_rows AS (SELECT * FROM sales_rows WHERE revenue IS NOT NULL),
priced_rows AS (SELECT * FROM sales_rows WHERE revenue IS NOT NULL AND quantity IS NOT NULL)"""

WEATHER_CTES = f"""
weather_split AS ({_split('weather_feed', "','", ',')}
),
weather_fields AS (
  SELECT file_name, line_no, received_at, line, field_count,
         CASE WHEN field_count = 7 THEN parts[1] END AS date,
         CASE WHEN field_count = 7 THEN parts[2] END AS temperature_field,
         CASE WHEN field_count = 7 THEN parts[3] END AS uncertainty,
         CASE WHEN field_count = 7 THEN parts[4] END AS city,
         CASE WHEN field_count = 7 THEN parts[5] END AS country,
         CASE WHEN field_count = 7 THEN parts[6] END AS latitude,
         CASE WHEN field_count = 7 THEN parts[7] END AS longitude,
         regexp_extract(CASE WHEN field_count = 7 THEN parts[2] END, '{NUMBER_FIELD}', 1) AS temperature_text
  FROM weather_split
),
weather_parsed AS (
  SELECT *, split_part(date, '-', 1) AS year_text,
         {exact_decimal('temperature_text', 'temperature')} AS temperature_exact,
         CASE WHEN field_count <> 7 THEN 'field_count'
              WHEN temperature_field = '' THEN 'empty_value'
              WHEN temperature IS NULL THEN 'bad_number' END AS reason
  FROM (SELECT *, {finite_double('temperature_text')} AS temperature FROM weather_fields)
),
temperature_rows AS (SELECT * FROM weather_parsed WHERE field_count = 7),
readings AS (SELECT * FROM temperature_rows WHERE temperature IS NOT NULL),
int_year_readings AS (
  SELECT * FROM (
    SELECT *, TRY_CAST(regexp_extract(year_text, '{INTEGER_FIELD}', 1) AS INTEGER) AS year FROM readings)
  WHERE year IS NOT NULL)"""

PRICE_CTES = f"""
price_split AS ({_split('price_lines', 'chr(9)', r'\t')}
),
price_fields AS (
  SELECT file_name, line_no, received_at, line, field_count,
         CASE WHEN field_count = 2 THEN parts[1] END AS key,
         CASE WHEN field_count = 2 THEN parts[2] END AS price_field
  FROM price_split
),
price_parsed AS (
  SELECT *,
         CASE WHEN field_count <> 2 THEN 'field_count'
              WHEN NOT contains(key, '-') THEN 'bad_key'
              WHEN price IS NULL THEN 'bad_number' END AS reason
  FROM (
    SELECT *,
           CASE WHEN contains(key, '-') THEN left(key, length(key) - length(string_split(key, '-')[-1]) - 1) END AS product,
           CASE WHEN contains(key, '-') THEN string_split(key, '-')[-1] END AS country,
           {finite_double(f"regexp_extract(price_field, '{NUMBER_FIELD}', 1)")} AS price
    FROM price_fields)
),
price_rows AS (SELECT * FROM price_parsed WHERE field_count = 2 AND product IS NOT NULL),
valid_prices AS (SELECT * FROM price_rows WHERE price IS NOT NULL)"""

# Words: maximal runs of anything but space, tab, line feed, carriage return, form feed.
WORD_PATTERN = r"[^ \t\n\r\f]+"

TEXT_CTES = f"""
line_words AS (
  SELECT file_name, received_at, line_no, line, regexp_extract_all(line, '{WORD_PATTERN}') AS words
  FROM story_lines
),
occurrences AS (
  SELECT file_name, received_at, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS position
  FROM line_words
),
word_counts AS (SELECT word, count(*) AS count FROM occurrences GROUP BY word)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
