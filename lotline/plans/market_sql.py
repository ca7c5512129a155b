"""Reference SQL (DuckDB dialect) for the market views."""

from lotline.plans.silver_sql import DEDUPLICATE_LISTINGS_SQL, SILVER_CTE

MONTHLY_PRICE_INDEX_SQL = "WITH listings AS (" + DEDUPLICATE_LISTINGS_SQL + """),
priced AS (SELECT date_trunc('month', listed_at)::DATE AS month, price,
                  avg(price) OVER (PARTITION BY Make, Model, year) AS usual FROM listings),
months AS (SELECT month, count(*) AS listings, avg(price) AS mean_price, 100 * sum(price) / sum(usual) AS price_index
           FROM priced GROUP BY month)
SELECT m.*, 100 * (m.price_index / p.price_index - 1) AS change_pct
FROM months m LEFT JOIN months p ON p.month = m.month - INTERVAL 1 MONTH"""

COMPARABLE_LISTINGS_SQL = "WITH " + SILVER_CTE + """,
usual AS (SELECT Make, Model, p_year, median(km) AS km FROM parsed GROUP BY ALL),
wanted AS (
  SELECT r.request_id, r.Make, r.Model, r.Year, row_number() OVER () AS request,
         COALESCE(NULLIF(TRY_CAST(regexp_replace(r.Kilometres, '[^0-9]', '', 'g') AS INTEGER), 0), u.km, (SELECT median(km) FROM parsed)) AS km
  FROM scoring_requests r LEFT JOIN usual u ON u.Make = r.Make AND u.Model = r.Model AND u.p_year = r.Year),
pairs AS (
  SELECT request_id, request, listing_id, source_file, Kilometres, Price, abs(Kilometres - km) AS km_difference
  FROM wanted JOIN silver USING (Make, Model, Year))
SELECT request_id, row_number() OVER nearest AS position, listing_id, source_file, Kilometres, Price, km_difference
FROM pairs
WINDOW nearest AS (PARTITION BY request ORDER BY km_difference, listing_id, source_file, Price, Kilometres)
QUALIFY position <= 5"""
