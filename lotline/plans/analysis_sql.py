"""Reference SQL (DuckDB dialect) stating what the gold analysis jobs return."""

from lotline.plans.gold_sql import FEATURES_CTE
from lotline.plans.silver_sql import PARSED_CTE

_G = "WITH " + FEATURES_CTE

COUNT_BY_MAKE_SQL = _G + """
SELECT Make, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, Make ASC) AS INTEGER) AS rank
FROM gold GROUP BY Make ORDER BY rank LIMIT 10"""

COUNT_BY_BODY_TYPE_SQL = _G + """
SELECT BodyType, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, BodyType ASC) AS INTEGER) AS rank
FROM gold GROUP BY BodyType"""

PRICE_BY_MAKE_SQL = _G + """
SELECT Make, avg(Price) AS avg_price, count(*) AS count,
       CAST(row_number() OVER (ORDER BY avg(Price) DESC, Make ASC) AS INTEGER) AS rank
FROM gold GROUP BY Make ORDER BY rank LIMIT 10"""

PRICE_BY_AGE_SQL = _G + """
SELECT vehicle_age, avg(Price) AS avg_price, count(*) AS count FROM gold GROUP BY vehicle_age"""

PRICE_BY_BODY_TYPE_SQL = _G + """
SELECT BodyType, avg(Price) AS avg_price, count(*) AS count,
       CAST(row_number() OVER (ORDER BY avg(Price) DESC, BodyType ASC) AS INTEGER) AS rank
FROM gold GROUP BY BodyType"""

PRICE_BY_FUEL_TYPE_SQL = _G + """
SELECT FuelType, avg(Price) AS avg_price, count(*) AS count,
       CAST(row_number() OVER (ORDER BY avg(Price) DESC, FuelType ASC) AS INTEGER) AS rank
FROM gold GROUP BY FuelType"""

DEPRECIATION_BY_MAKE_SQL = _G + """
SELECT Make, vehicle_age, avg(Price) AS avg_price, median(Price) AS median_price, count(*) AS count
FROM gold GROUP BY Make, vehicle_age"""


def _corr(x: str, y: str) -> str:
    ok = f"{x} IS NOT NULL AND NOT isnan({x}) AND {y} IS NOT NULL AND NOT isnan({y})"
    return (f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {ok}) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {ok}) >= 2 "
            f"AND max({x}) FILTER (WHERE {ok}) > min({x}) FILTER (WHERE {ok}) "
            f"AND max({y}) FILTER (WHERE {ok}) > min({y}) FILTER (WHERE {ok}) "
            f"THEN corr({y}, {x}) FILTER (WHERE {ok}) END AS r FROM gold")


_TARGET_FEATURES = ["Kilometres", "Year", "vehicle_age", "City", "Highway", "avg_fuel_efficiency"]
_MATRIX = ["Price", "Kilometres", "vehicle_age", "City", "Highway", "avg_fuel_efficiency",
           "engine_displacement", "cylinder_count"]

TARGET_CORRELATIONS_SQL = _G + ", pairs AS (" + " UNION ALL ".join(
    _corr("Price", f) for f in _TARGET_FEATURES) + ")\nSELECT y AS feature, n, r AS correlation FROM pairs"

CORRELATION_MATRIX_SQL = _G + ", pairs AS (" + " UNION ALL ".join(
    _corr(_MATRIX[i], _MATRIX[j]) for i in range(len(_MATRIX)) for j in range(i + 1, len(_MATRIX))
) + ")\nSELECT x, y, n, r FROM pairs"


def _histogram(source: str, column: str, bins: int) -> str:
    return f"""SELECT '{column}' AS column_name, CAST(b.bin AS INTEGER) AS bin,
       s.lo + (b.bin - 1) * s.w AS bin_low, s.lo + b.bin * s.w AS bin_high,
       (SELECT count(*) FROM {source} v
         WHERE v.{column} IS NOT NULL
           AND CASE WHEN s.w = 0 THEN 1
                    ELSE least({bins}, CAST(floor((CAST(v.{column} AS DOUBLE) - s.lo) / s.w) AS BIGINT) + 1) END
               = b.bin) AS count
FROM (SELECT CAST(min({column}) AS DOUBLE) AS lo,
             (CAST(max({column}) AS DOUBLE) - CAST(min({column}) AS DOUBLE)) / {bins} AS w FROM {source}) s,
     range(1, {bins} + 1) b(bin)
WHERE s.lo IS NOT NULL"""


VALUE_HISTOGRAMS_SQL = _G + "\n" + "\nUNION ALL\n".join(
    _histogram("gold", c, b) for c, b in [("Price", 50), ("Kilometres", 50), ("Year", 20), ("vehicle_age", 20)])

PRICE_DISTRIBUTION_SUMMARY_SQL = _G + """
SELECT count(Price) AS n, min(Price) AS min_price, max(Price) AS max_price, avg(Price) AS mean_price,
       median(Price) AS median_price FROM gold"""

TOP_BODY_TYPES_BY_MEDIAN_SQL = _G + """
SELECT BodyType, median(Price) AS median_price, count(*) AS count,
       CAST(row_number() OVER (ORDER BY median(Price) DESC, BodyType ASC) AS INTEGER) AS rank
FROM gold GROUP BY BodyType ORDER BY rank LIMIT 8"""

BODY_TYPE_BOX_STATS_SQL = _G + """,
top AS (SELECT BodyType FROM gold GROUP BY BodyType ORDER BY median(Price) DESC, BodyType ASC LIMIT 8),
q AS (
  SELECT BodyType, count(*) AS n, quantile_cont(Price, 0.25) AS q1, quantile_cont(Price, 0.5) AS median,
         quantile_cont(Price, 0.75) AS q3
  FROM gold WHERE BodyType IN (SELECT BodyType FROM top) GROUP BY BodyType
)
SELECT q.BodyType, q.n, q.q1, q.median, q.q3,
       min(g.Price) FILTER (WHERE g.Price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(g.Price) FILTER (WHERE g.Price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE g.Price < q.q1 - 1.5 * (q.q3 - q.q1) OR g.Price > q.q3 + 1.5 * (q.q3 - q.q1))
         AS outliers
FROM q JOIN gold g ON g.BodyType = q.BodyType
GROUP BY q.BodyType, q.n, q.q1, q.median, q.q3"""

RANDOM_ROWS_SQL = _G + """,
h AS (SELECT *, CAST(('0x' || substr(md5('42:rows:' || CAST(listing_id AS VARCHAR) || ':' || source_file), 1, 8))
                     AS UBIGINT) AS g FROM gold)
SELECT listing_id, source_file, Make, Model, Year, Kilometres, Price, CAST(g AS BIGINT) AS g
FROM h ORDER BY g, Price, Kilometres LIMIT 10"""

SAMPLE_IF_LARGE_SQL = _G + """
SELECT listing_id, source_file, split, Make, Model, Year, Kilometres, Price FROM gold
WHERE (SELECT count(*) FROM gold) <= 10000
   OR CAST(('0x' || substr(md5('42:sample:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1"""

APPROX_DISTINCT_MODELS_BY_MAKE_EXACT_SQL = "WITH " + PARSED_CTE + """
SELECT Make, count(*) AS rows, count(DISTINCT Model) AS distinct_models FROM parsed GROUP BY Make"""
