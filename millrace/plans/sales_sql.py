"""Reference SQL (DuckDB) for the sales reports, used to test them."""

from millrace.plans.feeds_sql import PRICE_CTES, SALES_CTES, exact_sum, ratio_exact, with_ctes

_W = with_ctes(SALES_CTES)

READ_SALES_LINES_SQL = _W + """
SELECT file_name, line_no, received_at, country, product, year, revenue, quantity FROM sales_rows"""

REVENUE_BY_COUNTRY_SQL = _W + f"""
SELECT country, {exact_sum('revenue', 'revenue_exact')} AS total_revenue FROM revenue_rows GROUP BY country"""

REVENUE_BY_COUNTRY_YEAR_SQL = _W + f"""
SELECT country, year, {exact_sum('revenue', 'revenue_exact')} AS total_revenue FROM revenue_rows GROUP BY country, year"""

REVENUE_BY_PRODUCT_SQL = _W + f"""
SELECT product, {exact_sum('revenue', 'revenue_exact')} AS total_revenue FROM revenue_rows GROUP BY product"""

REVENUE_BY_PRODUCT_LINE_YEAR_SQL = _W + f"""
SELECT product_line, year, {exact_sum('revenue', 'revenue_exact')} AS total_revenue
FROM revenue_rows GROUP BY product_line, year"""

REVENUE_BY_ORDER_METHOD_YEAR_SQL = _W + f"""
SELECT order_method, year, {exact_sum('revenue', 'revenue_exact')} AS total_revenue
FROM revenue_rows GROUP BY order_method, year"""

REVENUE_BY_QUARTER_SQL = _W + f"""
SELECT country, quarter, {exact_sum('revenue', 'revenue_exact')} AS total_revenue
FROM revenue_rows GROUP BY country, quarter"""

SALES_LINE_COUNT_BY_COUNTRY_SQL = _W + """
SELECT country, count(*) AS line_count FROM sales_rows GROUP BY country"""


def _avg_price(keys: str) -> str:
    num = exact_sum("revenue", "revenue_exact")
    den = exact_sum("quantity", "quantity_exact")
    return _W + f"""
SELECT {keys}, CASE WHEN ({den}) <> 0 THEN ({num}) / ({den}) END AS avg_price
FROM priced_rows GROUP BY {keys}"""


AVG_PRICE_BY_COUNTRY_SQL = _avg_price("country")
AVG_PRICE_BY_PRODUCT_COUNTRY_SQL = _avg_price("product, country")
AVG_PRICE_BY_PRODUCT_SQL = _avg_price("product")


def _mean_row_price(keys: str) -> str:
    return _W + f"""
SELECT {keys}, ({exact_sum('ratio', 'ratio_exact')}) / CAST(count(ratio) AS DOUBLE) AS mean_row_price
FROM (SELECT *, {ratio_exact('ratio')} AS ratio_exact
      FROM (SELECT *, CASE WHEN quantity <> 0 THEN revenue / quantity END AS ratio FROM priced_rows))
GROUP BY {keys}"""


MEAN_ROW_PRICE_BY_COUNTRY_SQL = _mean_row_price("country")
MEAN_ROW_PRICE_BY_PRODUCT_COUNTRY_SQL = _mean_row_price("product, country")

_PRICES = AVG_PRICE_BY_PRODUCT_COUNTRY_SQL

PRICIEST_COUNTRY_BY_PRODUCT_FROM_SALES_SQL = f"""
SELECT product, b.country AS country, -b.neg AS avg_price
FROM (SELECT product, min({{'neg': -avg_price, 'country': country}}) AS b
      FROM ({_PRICES}) WHERE avg_price IS NOT NULL GROUP BY product)"""

CHEAPEST_COUNTRY_BY_PRODUCT_SQL = f"""
SELECT product, b.country AS country, b.p AS avg_price
FROM (SELECT product, min({{'p': avg_price, 'country': country}}) AS b
      FROM ({_PRICES}) WHERE avg_price IS NOT NULL GROUP BY product)"""

PRICIEST_PRODUCT_BY_COUNTRY_SQL = f"""
SELECT country, b.product AS product, -b.neg AS avg_price
FROM (SELECT country, min({{'neg': -avg_price, 'product': product}}) AS b
      FROM ({_PRICES}) WHERE avg_price IS NOT NULL GROUP BY country)"""

TOP_COUNTRY_BY_YEAR_SQL = f"""
SELECT year, b.country AS country, -b.neg AS total_revenue
FROM (SELECT year, min({{'neg': -total_revenue, 'country': country}}) AS b
      FROM ({REVENUE_BY_COUNTRY_YEAR_SQL}) GROUP BY year)"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product) AS INTEGER) AS rank, product, total_revenue
FROM ({REVENUE_BY_PRODUCT_SQL}) ORDER BY total_revenue DESC, product LIMIT 10"""

REVENUE_ROLLUP_COUNTRY_YEAR_SQL = _W + f"""
SELECT CASE grouping(country, year) WHEN 0 THEN 'country_year' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, year, {exact_sum('revenue', 'revenue_exact')} AS total_revenue
FROM revenue_rows GROUP BY ROLLUP (country, year)"""

REVENUE_SHARE_BY_COUNTRY_SQL = _W + f"""
SELECT country, total_revenue,
       CASE WHEN grand <> 0 THEN total_revenue / grand END AS share
FROM (SELECT country, {exact_sum('revenue', 'revenue_exact')} AS total_revenue FROM revenue_rows GROUP BY country)
CROSS JOIN (SELECT {exact_sum('revenue', 'revenue_exact')} AS grand FROM revenue_rows)"""

YEARLY_REVENUE_CHANGE_BY_COUNTRY_SQL = f"""
SELECT cur.country, cur.year, cur.total_revenue, prev.total_revenue AS previous_revenue,
       cur.total_revenue - prev.total_revenue AS change,
       CASE WHEN prev.total_revenue <> 0 THEN (cur.total_revenue - prev.total_revenue) / prev.total_revenue END
         AS change_ratio
FROM (SELECT * FROM ({REVENUE_BY_COUNTRY_YEAR_SQL}) WHERE regexp_full_match(year, '[0-9]{{4}}')) cur
LEFT JOIN (SELECT * FROM ({REVENUE_BY_COUNTRY_YEAR_SQL}) WHERE regexp_full_match(year, '[0-9]{{4}}')) prev
  ON prev.country = cur.country AND CAST(prev.year AS INTEGER) = CAST(cur.year AS INTEGER) - 1"""

HOURLY_SALES_ARRIVALS_SQL = _W + f"""
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, country, count(*) AS lines,
       {exact_sum('revenue', 'revenue_exact')} AS revenue
FROM sales_rows GROUP BY 1, country"""

INGEST_SALES_TABLE_SQL = _W + """
SELECT file_name, received_at, line_no, country, order_method, retailer_type, product_line, product_type,
       product, year, quarter, revenue, quantity, gross_margin
FROM sales_rows WHERE revenue IS NOT NULL"""

SALES_AT_LIST_PRICE_SQL = with_ctes(SALES_CTES, PRICE_CTES) + """
SELECT s.file_name, s.received_at, s.line_no, s.product, s.country, revenue / quantity AS unit_price, list_price,
       CASE WHEN list_price <> 0 THEN revenue / quantity / list_price END AS price_ratio
FROM priced_rows s ASOF LEFT JOIN (
  SELECT product, country, received_at, last(price ORDER BY file_name, line_no) AS list_price
  FROM valid_prices GROUP BY product, country, received_at) p
ON s.product = p.product AND s.country = p.country AND s.received_at >= p.received_at
WHERE quantity <> 0"""

# Compares every two names. levenshtein counts bytes here, so each letter is first written as a byte of its own (up to 127 different ones).
PRODUCT_NAME_VARIANTS_SQL = _W + """,
names AS (SELECT product, count(*) AS n, regexp_extract_all(product, '(?s).') AS letters FROM sales_rows GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b,
       levenshtein(array_to_string(list_transform(a.letters, lambda c: chr(list_position(alphabet, c)::INT)), ''),
                   array_to_string(list_transform(b.letters, lambda c: chr(list_position(alphabet, c)::INT)), ''))::INT AS edits,
       a.n AS rows_a, b.n AS rows_b
FROM names a JOIN names b ON encode(a.product) < encode(b.product) AND abs(len(a.letters) - len(b.letters)) <= 2,
     (SELECT list(DISTINCT letter) AS alphabet FROM (SELECT unnest(letters) AS letter FROM names))
WHERE edits <= 2"""
