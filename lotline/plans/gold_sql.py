"""Reference SQL (DuckDB dialect) stating what the gold jobs return.

Built on the silver statement in ``silver_sql``; each constant is a complete
query over the ``vehicle_listings`` view.
"""

from lotline.plans.silver_sql import SILVER_CTE

FEATURES_CTE = SILVER_CTE + """,
features AS (
  SELECT *,
    2025 - Year AS f_age,
    (City + Highway) / 2.0 AS f_avg,
    CASE WHEN Kilometres > 0 THEN Price / Kilometres END AS f_ppk,
    TRY_CAST(regexp_extract(Engine, '(\\d+\\.?\\d*)\\s*L', 1) AS DOUBLE) AS f_disp,
    CASE WHEN regexp_matches(Engine, '(\\d+)\\s*cyl') THEN TRY_CAST(regexp_extract(Engine, '(\\d+)\\s*cyl', 1) AS INTEGER)
         WHEN regexp_matches(Engine, 'V(\\d+)') THEN TRY_CAST(regexp_extract(Engine, 'V(\\d+)', 1) AS INTEGER)
         WHEN regexp_matches(Engine, 'I-(\\d+)') THEN TRY_CAST(regexp_extract(Engine, 'I-(\\d+)', 1) AS INTEGER)
         WHEN regexp_matches(Engine, '(\\d+)\\s*Cylinder')
              THEN TRY_CAST(regexp_extract(Engine, '(\\d+)\\s*Cylinder', 1) AS INTEGER)
    END AS f_cyl,
    CAST(('0x' || substr(md5('42:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS f_h
  FROM silver
),
engine_imputed AS (
  SELECT *,
    COALESCE(f_disp, median(f_disp) OVER (PARTITION BY Make, Model), (SELECT median(f_disp) FROM features))
      AS f_disp_imp,
    COALESCE(CAST(f_cyl AS DOUBLE), median(f_cyl) OVER (PARTITION BY Make, Model),
             (SELECT median(f_cyl) FROM features)) AS f_cyl_imp,
    CASE WHEN f_h < 0.8 THEN 'train' ELSE 'test' END AS f_split
  FROM features
),
freq AS (
  SELECT Model AS fq_model, count(*) AS fq_n FROM engine_imputed WHERE f_split = 'train' GROUP BY Model
),
encoded AS (
  SELECT e.*, COALESCE(fq_n, 1) AS f_freq
  FROM engine_imputed e LEFT JOIN freq ON e.Model = freq.fq_model
),
gold AS (
  SELECT Model, listing_id, source_file,
         COALESCE(NULLIF(Make, ''), 'Unknown') AS Make, Year, CAST(f_age AS DOUBLE) AS vehicle_age, Kilometres,
         COALESCE(NULLIF(BodyType, ''), 'Unknown') AS BodyType,
         f_disp_imp AS engine_displacement, f_cyl_imp AS cylinder_count,
         COALESCE(NULLIF(Transmission, ''), 'Unknown') AS Transmission,
         COALESCE(NULLIF(Drivetrain, ''), 'Unknown') AS Drivetrain,
         COALESCE(NULLIF(FuelType, ''), 'Unknown') AS FuelType,
         City, Highway, f_avg AS avg_fuel_efficiency, Price,
         CAST(f_freq AS BIGINT) AS model_frequency, ln(1 + f_freq) AS model_frequency_log, f_split AS split
  FROM encoded WHERE Price IS NOT NULL
)"""

DERIVE_VEHICLE_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT listing_id, source_file, Engine, CAST(f_age AS INTEGER) AS vehicle_age, f_avg AS avg_fuel_efficiency,
       f_ppk AS price_per_km, f_disp AS engine_displacement, f_cyl AS cylinder_count
FROM features"""

IMPUTE_ENGINE_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT listing_id, source_file, Make, Model, f_disp AS engine_displacement,
       f_disp_imp AS engine_displacement_imputed, f_cyl AS cylinder_count, f_cyl_imp AS cylinder_count_imputed
FROM engine_imputed"""

TRAIN_TEST_SPLIT_SQL = "WITH " + FEATURES_CTE + """
SELECT listing_id, source_file, f_h AS h, f_split AS split FROM engine_imputed"""

SPLIT_SUMMARY_SQL = "WITH " + FEATURES_CTE + """,
s AS (SELECT * FROM (VALUES ('train'), ('test')) v(split))
SELECT s.split, CAST(count(g.split) AS BIGINT) AS rows,
       round(100.0 * count(g.split) / NULLIF((SELECT count(*) FROM gold), 0), 2) AS pct
FROM s LEFT JOIN gold g ON g.split = s.split GROUP BY s.split"""

FIT_MODEL_FREQUENCIES_SQL = "WITH " + FEATURES_CTE + """
SELECT fq_model AS Model, fq_n AS model_frequency FROM freq"""

FREQUENCY_ENCODE_MODELS_SQL = "WITH " + FEATURES_CTE + """
SELECT listing_id, source_file, Model, f_split AS split, CAST(f_freq AS BIGINT) AS model_frequency,
       ln(1 + f_freq) AS model_frequency_log
FROM encoded"""

UNSEEN_TEST_MODELS_SQL = "WITH " + FEATURES_CTE + """
SELECT Model, count(*) AS test_rows FROM engine_imputed t
WHERE f_split = 'test'
  AND NOT EXISTS (SELECT 1 FROM engine_imputed r WHERE r.f_split = 'train' AND r.Model IS NOT DISTINCT FROM t.Model)
GROUP BY Model"""

ASSIGN_CV_FOLDS_SQL = "WITH " + FEATURES_CTE + """
SELECT listing_id, source_file,
       CAST(CAST(('0x' || substr(md5('fold:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 3 AS INTEGER)
         AS fold
FROM gold WHERE split = 'train'"""

BUILD_GOLD_SQL = "WITH " + FEATURES_CTE + """
SELECT * FROM gold"""
