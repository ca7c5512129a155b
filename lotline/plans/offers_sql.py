"""Reference SQL (DuckDB dialect) for offers known at a request and rivals until a sale."""

from lotline.plans.feeds_sql import MERGE_DAILY_FEEDS_SQL

_FILE_DATE = """CAST(try_strptime(regexp_extract(source_file, '^listings-([0-9]{4}-[0-9]{2}-[0-9]{2})-.*\\.csv$', 1), '%Y-%m-%d') AS DATE)"""

MARKET_PRICE_AT_REQUEST_SQL = f"""
WITH listings AS (SELECT *, {_FILE_DATE} AS delivered FROM vehicle_listings WHERE Price BETWEEN 1000 AND 1000000),
seen AS (
  SELECT r.request_id, l.listing_id, l.source_file, l.Price
  FROM scoring_requests r JOIN listings l USING (Make, Model, Year)
  WHERE l.delivered < CAST(timezone('UTC', r.requested_at) AS DATE)
  QUALIFY row_number() OVER (PARTITION BY r.request_id, l.listing_id ORDER BY l.source_file DESC, l.Price) = 1)
SELECT r.request_id, count(s.listing_id) AS ads, avg(s.Price) AS mean_price,
       arg_max(s.Price, (s.source_file, s.listing_id)) AS last_price
FROM scoring_requests r LEFT JOIN seen s USING (request_id) GROUP BY r.request_id"""

RIVAL_ADS_UNTIL_SALE_SQL = f"""
WITH current_ads AS ({MERGE_DAILY_FEEDS_SQL}),
ads AS (
  SELECT Make, Model, Year, Price, CAST(timezone('UTC', listed_at) AS DATE) AS first_day, {_FILE_DATE} AS last_day
  FROM current_ads WHERE Price BETWEEN 1000 AND 1000000),
sales AS (
  SELECT s.request_id, s.sold_price, r.Make, r.Model, r.Year,
         CAST(timezone('UTC', r.requested_at) AS DATE) AS first_day, CAST(timezone('UTC', s.sold_at) AS DATE) AS last_day
  FROM request_sales s JOIN scoring_requests r USING (request_id))
SELECT s.request_id, s.last_day - s.first_day AS days_to_sale, any_value(s.sold_price) AS sold_price,
       count(a.Price) AS rival_ads, min(a.Price) AS lowest_price, avg(a.Price) AS mean_price
FROM sales s LEFT JOIN ads a ON a.Make = s.Make AND a.Model = s.Model AND a.Year = s.Year
  AND a.first_day <= a.last_day AND s.first_day <= s.last_day AND a.first_day <= s.last_day AND a.last_day >= s.first_day
GROUP BY s.request_id, s.first_day, s.last_day"""
