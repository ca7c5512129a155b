"""Reference SQL (DuckDB dialect) stating what the feed profile jobs return."""

from lotline.plans.silver_sql import ROW_ORDER_SQL

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {ROW_ORDER_SQL}) AS INTEGER) AS position,
       source_file, listing_id, listed_at, Year, Make, Model, Kilometres, Price
FROM vehicle_listings ORDER BY position LIMIT 10"""


def _stripped(c: str) -> str:
    return f"regexp_replace(regexp_replace(replace({c}, 'L/100km', ''), ' - .*', ''), '[^0-9.]', '', 'g')"


def _consumption_fails(c: str) -> str:
    s = _stripped(c)
    return f"({c} IS NOT NULL AND NOT (regexp_full_match({s}, '[0-9]*\\.?[0-9]*') AND regexp_matches({s}, '[0-9]')))"


UNPARSED_FIELD_VALUES_SQL = f"""
SELECT 'Kilometres' AS column_name, Kilometres AS raw_value, count(*) AS rows FROM vehicle_listings
WHERE Kilometres IS NOT NULL
  AND COALESCE(TRY_CAST(regexp_replace(Kilometres, '[^0-9]', '', 'g') AS INTEGER), 0) = 0
GROUP BY Kilometres
UNION ALL
SELECT 'City', City, count(*) FROM vehicle_listings WHERE {_consumption_fails('City')} GROUP BY City
UNION ALL
SELECT 'Highway', Highway, count(*) FROM vehicle_listings WHERE {_consumption_fails('Highway')} GROUP BY Highway"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (
  SELECT CAST(date_diff('day',
           CAST(timezone('UTC', listed_at) AS DATE),
           CAST(try_strptime(regexp_extract(source_file, '^listings-([0-9]{4}-[0-9]{2}-[0-9]{2})-.*\\.csv$', 1),
                             '%Y-%m-%d') AS DATE)) AS INTEGER) AS lag_days
  FROM vehicle_listings
)
SELECT lag_days, count(*) AS rows, round(100.0 * count(*) / (SELECT count(*) FROM d), 2) AS share
FROM d GROUP BY lag_days"""

LISTING_PRICE_HISTORY_SQL = f"""
WITH r AS (
  SELECT listing_id, source_file, Price,
         row_number() OVER (PARTITION BY listing_id ORDER BY {ROW_ORDER_SQL}) AS rn_first,
         row_number() OVER (PARTITION BY listing_id ORDER BY {ROW_ORDER_SQL.replace('ASC NULLS FIRST', 'DESC NULLS LAST')})
           AS rn_last
  FROM vehicle_listings
)
SELECT listing_id, count(*) AS appearances, count(DISTINCT source_file) AS files,
       max(source_file) FILTER (WHERE rn_first = 1) AS first_file,
       max(source_file) FILTER (WHERE rn_last = 1) AS last_file,
       max(Price) FILTER (WHERE rn_first = 1) AS first_price,
       max(Price) FILTER (WHERE rn_last = 1) AS last_price,
       min(Price) AS min_price, max(Price) AS max_price,
       max(Price) FILTER (WHERE rn_first = 1) - max(Price) FILTER (WHERE rn_last = 1) AS price_drop
FROM r GROUP BY listing_id HAVING count(DISTINCT source_file) >= 2"""
