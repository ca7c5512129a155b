"""Reference SQL (DuckDB dialect) stating what the stand-in predictor and
its error analyses return."""

from lotline.plans.analysis_sql import _histogram
from lotline.plans.gold_sql import FEATURES_CTE

PREDICTIONS_CTE = FEATURES_CTE + """,
train AS (SELECT * FROM gold WHERE split = 'train'),
test AS (SELECT * FROM gold WHERE split = 'test'),
make_means AS (SELECT Make AS mm_make, avg(Price) AS mm_mean FROM train GROUP BY Make),
preds AS (
  SELECT t.listing_id, t.source_file, t.Make, t.Model, t.Year, t.Kilometres, t.Price,
         COALESCE(mm_mean, (SELECT avg(Price) FROM train)) AS prediction
  FROM test t LEFT JOIN make_means ON t.Make = mm_make
),
errs AS (
  SELECT *, Price - prediction AS residual, abs(Price - prediction) AS absolute_error,
         CASE WHEN Price <> 0 THEN 100.0 * abs(Price - prediction) / Price END AS percentage_error
  FROM preds
)"""

_P = "WITH " + PREDICTIONS_CTE

BASELINE_PREDICTIONS_SQL = _P + """
SELECT * FROM preds"""

PREDICTION_ERRORS_SQL = _P + """
SELECT listing_id, source_file, Price, prediction, residual, absolute_error, percentage_error FROM errs"""

ERROR_STATS_SQL = _P + """
SELECT count(*) AS n, avg(absolute_error) AS mean_abs_error, stddev_samp(absolute_error) AS std_abs_error,
       min(absolute_error) AS min_abs_error, max(absolute_error) AS max_abs_error,
       avg(percentage_error) AS mean_pct_error FROM errs"""

PREDICTION_SUMMARY_SQL = _P + """
SELECT count(*) AS n, min(Price) AS min_actual, max(Price) AS max_actual, avg(Price) AS mean_actual,
       min(prediction) AS min_predicted, max(prediction) AS max_predicted, avg(prediction) AS mean_predicted
FROM preds"""

PREDICTION_RESIDUALS_SQL = _P + """
SELECT listing_id, source_file, Price AS actual, prediction AS predicted, Price - prediction AS residual,
       (SELECT least(min(Price), min(prediction)) FROM preds) AS line_low,
       (SELECT greatest(max(Price), max(prediction)) FROM preds) AS line_high
FROM preds"""

REGRESSION_METRICS_SQL = _P + """
SELECT count(*) AS n, sqrt(avg((Price - prediction) ^ 2)) AS rmse, avg(abs(Price - prediction)) AS mae,
       CASE WHEN max(Price) > min(Price)
            THEN 1 - sum((Price - prediction) ^ 2) / sum((Price - (SELECT avg(Price) FROM preds)) ^ 2) END AS r2
FROM preds"""

ERROR_BY_MAKE_SQL = _P + """
SELECT Make, count(*) AS n, avg(absolute_error) AS mean_abs_error, sqrt(avg(residual ^ 2)) AS rmse,
       avg(percentage_error) AS mean_pct_error,
       CAST(row_number() OVER (ORDER BY avg(absolute_error) DESC, Make ASC) AS INTEGER) AS rank
FROM errs GROUP BY Make"""

ERROR_HISTOGRAMS_SQL = _P + "\n" + _histogram("errs", "residual", 50) + "\nUNION ALL\n" + \
    _histogram("errs", "absolute_error", 50)

ACTUAL_VS_PREDICTED_HEXBIN_SQL = _P + """,
pts AS (SELECT Price AS x, prediction AS y FROM preds WHERE Price IS NOT NULL AND prediction IS NOT NULL),
r AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pts),
s AS (SELECT x0, y0, CASE WHEN x1 - x0 = 0 THEN 1.0 ELSE (x1 - x0) / 40.0 END AS sx,
             CASE WHEN y1 - y0 = 0 THEN 1.0 ELSE (y1 - y0) / 23.0 END AS sy FROM r),
p AS (SELECT (x - x0) / sx AS px, (y - y0) / sy AS py, x0, y0, sx, sy FROM pts, s),
c AS (
  SELECT *, round_even(px, 0) AS ax, round_even(py, 0) AS ay, floor(px) + 0.5 AS bx, floor(py) + 0.5 AS by_
  FROM p
),
d AS (
  SELECT *, ((px - ax) ^ 2 + 3 * (py - ay) ^ 2) < ((px - bx) ^ 2 + 3 * (py - by_) ^ 2) AS in_a FROM c
)
SELECT CASE WHEN in_a THEN 'A' ELSE 'B' END AS lattice,
       CAST(floor(CASE WHEN in_a THEN ax ELSE bx END) AS INTEGER) AS i,
       CAST(floor(CASE WHEN in_a THEN ay ELSE by_ END) AS INTEGER) AS j,
       any_value(x0) + (CAST(floor(CASE WHEN in_a THEN ax ELSE bx END) AS INTEGER)
                        + CASE WHEN in_a THEN 0.0 ELSE 0.5 END) * any_value(sx) AS center_x,
       any_value(y0) + (CAST(floor(CASE WHEN in_a THEN ay ELSE by_ END) AS INTEGER)
                        + CASE WHEN in_a THEN 0.0 ELSE 0.5 END) * any_value(sy) AS center_y,
       count(*) AS count
FROM d GROUP BY 1, 2, 3, in_a"""

COMPARE_BASELINES_SQL = _P + """,
age_means AS (SELECT Make AS am_make, vehicle_age AS am_age, avg(Price) AS am_mean FROM train GROUP BY Make, vehicle_age),
cand AS (
  SELECT t.Price, (SELECT avg(Price) FROM train) AS global_mean,
         COALESCE(mm_mean, (SELECT avg(Price) FROM train)) AS make_mean,
         COALESCE(am_mean, mm_mean, (SELECT avg(Price) FROM train)) AS make_age_mean
  FROM test t LEFT JOIN make_means ON t.Make = mm_make
              LEFT JOIN age_means ON t.Make = am_make AND t.vehicle_age = am_age
),
long AS (
  SELECT 'global_mean' AS model, Price, global_mean AS p FROM cand
  UNION ALL SELECT 'make_mean', Price, make_mean FROM cand
  UNION ALL SELECT 'make_age_mean', Price, make_age_mean FROM cand
),
m AS (
  SELECT model, sqrt(avg((Price - p) ^ 2)) AS rmse, avg(abs(Price - p)) AS mae,
         CASE WHEN max(Price) > min(Price)
              THEN 1 - sum((Price - p) ^ 2) / (var_pop(Price) * count(Price)) END AS r2
  FROM long GROUP BY model
)
SELECT model, rmse, mae, r2, CAST(row_number() OVER (ORDER BY rmse, model) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY rmse, model) = 1 AS best
FROM m"""
