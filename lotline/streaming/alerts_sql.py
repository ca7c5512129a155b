"""Reference SQL (DuckDB dialect): the alerts that all feed files together give."""

PRICE_DROP_ALERTS_SQL = """
WITH prices AS (SELECT listing_id, source_file, min(Price) AS price FROM vehicle_listings
                WHERE Price BETWEEN 1000 AND 1000000 GROUP BY ALL),
steps AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY source_file) AS previous_price FROM prices)
SELECT listing_id, source_file, previous_price, price, 100 * (previous_price - price) / previous_price AS drop_pct
FROM steps WHERE price < previous_price"""
