"""Reference SQL (DuckDB dialect) stating what the silver jobs return.

Each constant is a complete query over the tables registered as views under
their names (``vehicle_listings``). Tests run them next to the Spark jobs and
compare the rows. The SQL is written independently of the Spark plans: it
uses ordered windows where the jobs use grouped aggregates and joins.
"""

# Row order used for "first row" choices: source file, listing id, then the
# remaining listing columns in table order, NULLs first.
ROW_ORDER_SQL = (
    "source_file ASC NULLS FIRST, listing_id ASC NULLS FIRST, listed_at ASC NULLS FIRST, "
    "Year ASC NULLS FIRST, Make ASC NULLS FIRST, Model ASC NULLS FIRST, Kilometres ASC NULLS FIRST, "
    "Body_Type ASC NULLS FIRST, Engine ASC NULLS FIRST, Transmission ASC NULLS FIRST, "
    "Drivetrain ASC NULLS FIRST, Exterior_Colour ASC NULLS FIRST, Interior_Colour ASC NULLS FIRST, "
    "Passengers ASC NULLS FIRST, Doors ASC NULLS FIRST, Fuel_Type ASC NULLS FIRST, "
    "City ASC NULLS FIRST, Highway ASC NULLS FIRST, Price ASC NULLS FIRST"
)

PARSED_CTE = """
parsed AS (
  SELECT *,
    CAST(Year AS INTEGER) AS p_year,
    CAST(Price AS DOUBLE) AS p_price,
    NULLIF(TRY_CAST(regexp_replace(Kilometres, '[^0-9]', '', 'g') AS INTEGER), 0) AS km,
    TRY_CAST(regexp_replace(regexp_replace(replace(City, 'L/100km', ''), ' - .*', ''),
                            '[^0-9.]', '', 'g') AS DOUBLE) AS p_city,
    TRY_CAST(regexp_replace(regexp_replace(replace(Highway, 'L/100km', ''), ' - .*', ''),
                            '[^0-9.]', '', 'g') AS DOUBLE) AS p_highway,
    CASE WHEN upper(Fuel_Type) LIKE '%GASOLINE%' THEN 'Gasoline'
         WHEN upper(Fuel_Type) LIKE '%GAS%' THEN 'Gasoline'
         WHEN upper(Fuel_Type) LIKE '%PREMIUM%' THEN 'Premium Unleaded'
         WHEN upper(Fuel_Type) LIKE '%DIESEL%' THEN 'Diesel'
         WHEN upper(Fuel_Type) LIKE '%ELECTRIC%' THEN 'Electric'
         WHEN upper(Fuel_Type) LIKE '%HYBRID%' THEN 'Hybrid'
         ELSE trim(upper(Fuel_Type)) END AS p_fuel_type,
    trim(upper(Engine)) AS p_engine,
    trim(upper(Transmission)) AS p_transmission
  FROM vehicle_listings
)"""

IMPUTED_CTE = PARSED_CTE + """,
imputed AS (
  SELECT *,
    COALESCE(CAST(km AS DOUBLE), km_group_median, (SELECT median(km) FROM parsed)) AS km_imputed,
    km IS NULL AS was_imputed,
    CASE WHEN p_engine IS NOT NULL AND p_engine <> '' THEN p_engine ELSE engine_first END AS engine_imputed,
    CASE WHEN p_transmission IS NOT NULL AND p_transmission <> '' THEN p_transmission
         ELSE transmission_first END AS transmission_imputed,
    COALESCE(p_city, city_group_median, (SELECT median(p_city) FROM parsed)) AS city_imputed,
    COALESCE(p_highway, highway_group_median, (SELECT median(p_highway) FROM parsed)) AS highway_imputed,
    CASE WHEN Passengers IS NOT NULL AND NOT isnan(Passengers) THEN Passengers
         WHEN upper(Body_Type) LIKE '%SUV%' THEN 5.0
         WHEN upper(Body_Type) LIKE '%TRUCK%' THEN 2.0
         WHEN upper(Body_Type) LIKE '%COUPE%' THEN 4.0
         ELSE 5.0 END AS passengers_imputed,
    CASE WHEN Doors IS NULL OR Doors = '' THEN
              CASE WHEN upper(Body_Type) LIKE '%COUPE%' OR upper(Body_Type) LIKE '%TRUCK%'
                   THEN 2.0 ELSE 4.0 END
         WHEN regexp_replace(Doors, '[^0-9]', '', 'g') <> ''
              THEN CAST(regexp_replace(Doors, '[^0-9]', '', 'g') AS DOUBLE)
         ELSE 4.0 END AS doors_imputed
  FROM (
    SELECT *,
      median(km) OVER (PARTITION BY Make, Model, p_year) AS km_group_median,
      first_value(p_engine IGNORE NULLS) OVER (PARTITION BY Make, Model ORDER BY {order}
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS engine_first,
      first_value(p_transmission IGNORE NULLS) OVER (PARTITION BY Make, Model ORDER BY {order}
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS transmission_first,
      median(p_city) OVER (PARTITION BY Make, Model) AS city_group_median,
      median(p_highway) OVER (PARTITION BY Make, Model) AS highway_group_median
    FROM parsed
  ) w
)""".replace("{order}", ROW_ORDER_SQL)

RANGE_OK_SQL = ("COALESCE(p_year BETWEEN 1990 AND 2026, false) AND COALESCE(p_price BETWEEN 1000 AND 1000000, false) "
                "AND COALESCE(km_imputed BETWEEN 0 AND 500000, false)")

DEDUP_KEYS_SQL = "Make, Model, p_year, km_imputed, p_price, Body_Type, engine_imputed, transmission_imputed"
DEDUP_KEYS_OUT_SQL = ("Make, Model, p_year AS year, km_imputed, p_price AS price, Body_Type, engine_imputed, "
                      "transmission_imputed")

SILVER_CTE = IMPUTED_CTE + """,
kept AS (SELECT * FROM imputed WHERE {ok}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn,
         count(*) OVER (PARTITION BY {keys}) AS group_rows,
         count(DISTINCT listing_id) OVER (PARTITION BY {keys}) AS distinct_listing_ids
  FROM kept
),
deduped AS (SELECT * FROM ranked WHERE rn = 1),
silver AS (
  SELECT source_file, listing_id, Make, Model, CAST(Year AS INTEGER) AS Year, km_imputed AS Kilometres,
         Body_Type AS BodyType, engine_imputed AS Engine, transmission_imputed AS Transmission,
         Drivetrain, Exterior_Colour AS ExteriorColour, Interior_Colour AS InteriorColour,
         passengers_imputed AS Passengers, doors_imputed AS Doors, p_fuel_type AS FuelType,
         city_imputed AS City, highway_imputed AS Highway, p_price AS Price
  FROM deduped
  WHERE city_imputed IS NOT NULL OR highway_imputed IS NOT NULL
)""".replace("{ok}", RANGE_OK_SQL).replace("{keys}", DEDUP_KEYS_SQL).replace("{order}", ROW_ORDER_SQL)

PARSE_LISTING_FIELDS_SQL = "WITH " + PARSED_CTE + """
SELECT listing_id, source_file, p_year AS year, p_price AS price, km, p_city AS city, p_highway AS highway,
       p_fuel_type AS fuel_type, p_engine AS engine, p_transmission AS transmission FROM parsed"""

IMPUTE_ODOMETER_SQL = "WITH " + IMPUTED_CTE + """
SELECT listing_id, source_file, Make, Model, Year, km, km_imputed, was_imputed FROM imputed"""

IMPUTED_ROWS_SQL = "WITH " + IMPUTED_CTE + """
SELECT listing_id, source_file, Make, Model, Year, Kilometres, km_imputed,
       CASE WHEN km_group_median IS NOT NULL THEN 'group' ELSE 'global' END AS source
FROM imputed WHERE was_imputed"""

IMPUTE_ENGINE_TRANSMISSION_SQL = "WITH " + IMPUTED_CTE + """
SELECT listing_id, source_file, Make, Model, p_engine AS engine, engine_imputed,
       p_transmission AS transmission, transmission_imputed
FROM imputed"""

IMPUTE_FUEL_CONSUMPTION_SQL = "WITH " + IMPUTED_CTE + """
SELECT listing_id, source_file, Make, Model, p_city AS city, city_imputed, p_highway AS highway, highway_imputed
FROM imputed"""

IMPUTE_PASSENGERS_DOORS_SQL = "WITH " + IMPUTED_CTE + """
SELECT listing_id, source_file, Body_Type, Passengers, Doors, passengers_imputed, doors_imputed
FROM imputed"""

FILTER_LISTING_RANGES_SQL = "WITH " + IMPUTED_CTE + f"""
SELECT listing_id, source_file, p_year AS year, p_price AS price, km_imputed FROM imputed WHERE {RANGE_OK_SQL}"""

RANGE_FILTER_REJECTS_SQL = "WITH " + IMPUTED_CTE + """
SELECT listing_id, source_file, p_year AS year, p_price AS price, km_imputed,
       CASE WHEN NOT COALESCE(p_year BETWEEN 1990 AND 2026, false) THEN 'year'
            WHEN NOT COALESCE(p_price BETWEEN 1000 AND 1000000, false) THEN 'price'
            ELSE 'kilometres' END AS reason
FROM imputed WHERE NOT (""" + RANGE_OK_SQL + ")"

DEDUPLICATE_LISTINGS_SQL = "WITH " + SILVER_CTE + f"""
SELECT listing_id, source_file, listed_at, {DEDUP_KEYS_OUT_SQL} FROM deduped"""

DUPLICATE_GROUPS_SQL = "WITH " + SILVER_CTE + f"""
SELECT {DEDUP_KEYS_OUT_SQL}, group_rows, distinct_listing_ids, listing_id AS survivor_listing_id
FROM deduped WHERE group_rows >= 2"""

CLEANING_AUDIT_SQL = "WITH " + SILVER_CTE + """,
c AS (SELECT (SELECT count(*) FROM vehicle_listings) AS n0, (SELECT count(*) FROM kept) AS n1,
             (SELECT count(*) FROM deduped) AS n2, (SELECT count(*) FROM silver) AS n3)
SELECT 'range_filter' AS stage, n0 AS rows_before, n1 AS rows_after, n0 - n1 AS rows_removed,
       round(100.0 * (n0 - n1) / NULLIF(n0, 0), 2) AS pct_removed FROM c
UNION ALL
SELECT 'deduplicate', n1, n2, n1 - n2, round(100.0 * (n1 - n2) / NULLIF(n1, 0), 2) FROM c
UNION ALL
SELECT 'require_consumption', n2, n3, n2 - n3, round(100.0 * (n2 - n3) / NULLIF(n2, 0), 2) FROM c"""

BUILD_SILVER_SQL = "WITH " + SILVER_CTE + """
SELECT * FROM silver"""

NULL_PROFILE_SQL = """
WITH counts AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE listing_id IS NULL) AS listing_id,
    count(*) FILTER (WHERE listed_at IS NULL) AS listed_at,
    count(*) FILTER (WHERE Year IS NULL) AS "Year",
    count(*) FILTER (WHERE Make IS NULL) AS Make,
    count(*) FILTER (WHERE Model IS NULL) AS Model,
    count(*) FILTER (WHERE Kilometres IS NULL) AS Kilometres,
    count(*) FILTER (WHERE Body_Type IS NULL) AS Body_Type,
    count(*) FILTER (WHERE Engine IS NULL) AS Engine,
    count(*) FILTER (WHERE Transmission IS NULL) AS Transmission,
    count(*) FILTER (WHERE Drivetrain IS NULL) AS Drivetrain,
    count(*) FILTER (WHERE Exterior_Colour IS NULL) AS Exterior_Colour,
    count(*) FILTER (WHERE Interior_Colour IS NULL) AS Interior_Colour,
    count(*) FILTER (WHERE Passengers IS NULL OR isnan(Passengers)) AS Passengers,
    count(*) FILTER (WHERE Doors IS NULL) AS Doors,
    count(*) FILTER (WHERE Fuel_Type IS NULL) AS Fuel_Type,
    count(*) FILTER (WHERE City IS NULL) AS City,
    count(*) FILTER (WHERE Highway IS NULL) AS Highway,
    count(*) FILTER (WHERE Price IS NULL OR isnan(Price)) AS Price
  FROM vehicle_listings
), long AS (
  UNPIVOT (SELECT * EXCLUDE (total) FROM counts) ON COLUMNS(*) INTO NAME "Column" VALUE Null_Count
)
SELECT "Column", CAST(Null_Count AS BIGINT) AS Null_Count, (SELECT total FROM counts) AS Total_Rows,
       round(100.0 * Null_Count / NULLIF((SELECT total FROM counts), 0), 2) AS Null_Percentage,
       CAST(row_number() OVER (ORDER BY Null_Count DESC, "Column" ASC) AS INTEGER) AS "Rank"
FROM long"""

QUALITY_METRICS_SQL = "WITH " + SILVER_CTE + """
SELECT 'bronze' AS layer, count(*) AS total_rows,
       count(*) FILTER (WHERE Kilometres IS NULL) AS null_kilometres,
       count(*) FILTER (WHERE City IS NULL) AS null_city,
       count(*) FILTER (WHERE Highway IS NULL) AS null_highway,
       count(*) FILTER (WHERE Engine IS NULL OR Engine = '') AS missing_engine,
       count(*) FILTER (WHERE Transmission IS NULL OR Transmission = '') AS missing_transmission
FROM vehicle_listings
UNION ALL
SELECT 'silver', count(*),
       count(*) FILTER (WHERE Kilometres IS NULL),
       count(*) FILTER (WHERE City IS NULL),
       count(*) FILTER (WHERE Highway IS NULL),
       count(*) FILTER (WHERE Engine IS NULL OR Engine = ''),
       count(*) FILTER (WHERE Transmission IS NULL OR Transmission = '')
FROM silver"""
