"""Reference SQL (DuckDB dialect) for the table of current ads."""

from lotline.plans import spec

MERGE_DAILY_FEEDS_SQL = """
SELECT * EXCLUDE (place), (SELECT min(source_file) FROM vehicle_listings f WHERE f.listing_id = ads.listing_id) AS first_source_file
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY {latest_first}) AS place
      FROM (SELECT {columns} FROM vehicle_listings)) ads
WHERE place = 1""".format(columns=", ".join(["listing_id", *[c for c in spec.ROW_ORDER if c != "listing_id"]]),
                          latest_first=", ".join(f"{c} DESC NULLS LAST" for c in spec.ROW_ORDER))
