"""Reference SQL (DuckDB) for the price-line reports, used to test them."""

from millrace.plans.feeds_sql import PRICE_CTES, with_ctes

_W = with_ctes(PRICE_CTES)

READ_PRICE_LINES_SQL = _W + """
SELECT file_name, line_no, received_at, product, country, price FROM price_rows"""

PRICIEST_COUNTRY_BY_PRODUCT_SQL = _W + """
SELECT product, b.country AS country, -b.neg AS avg_price
FROM (SELECT product, min({'neg': -price, 'country': country}) AS b FROM valid_prices GROUP BY product)"""

_LATEST = _W + """
SELECT product, country, b.price AS price, b.received_at AS updated_at
FROM (SELECT product, country,
             max({'received_at': received_at, 'file_name': file_name, 'line_no': line_no, 'price': price}) AS b
      FROM valid_prices GROUP BY product, country)"""

UPSERT_LATEST_PRICES_SQL = _LATEST

PRICIEST_COUNTRY_FROM_LATEST_PRICES_SQL = f"""
SELECT product, b.country AS country, -b.neg AS price
FROM (SELECT product, min({{'neg': -price, 'country': country}}) AS b FROM ({_LATEST}) GROUP BY product)"""

REJECTED_PRICE_LINES_SQL = _W + """
SELECT file_name, received_at, line_no, line, reason FROM price_parsed WHERE reason IS NOT NULL"""

PRICE_HISTORY_SQL = _W + """,
points AS (
  SELECT product, country, received_at, last(price ORDER BY file_name, line_no) AS price
  FROM valid_prices GROUP BY product, country, received_at),
changes AS (
  SELECT *, lag(price) OVER (PARTITION BY product, country ORDER BY received_at) AS old FROM points
  QUALIFY old IS NULL OR old <> price)
SELECT product, country, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY product, country ORDER BY received_at) AS valid_to, price
FROM changes"""
