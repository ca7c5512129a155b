"""lotline: used-vehicle listing analytics on Apache Spark.

The package turns raw marketplace listing feeds into clean bronze, silver and
gold tables, derives model features, trains and tunes price models,
scores requests in batch and as a stream, and computes the diagnostic tables
(profiles, distributions, error analyses) that a data team reads.

Layout:

* ``lotline.functions`` - column expressions (parsing, standardising, hashing).
* ``lotline.operators`` - generic DataFrame -> DataFrame steps (imputation,
  filtering, deduplication, profiling, statistics, sampling, encoding).
* ``lotline.sources`` - readers and writers (parquet tables, CSV feeds, layers).
* ``lotline.plans`` - the vehicle recipe: layers and the named jobs over a
  dataset folder.
* ``lotline.models`` - feature vectors, regressors, tuning and scoring.
* ``lotline.streaming`` - Structured Streaming versions of the ingest,
  aggregation and scoring jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "models", "streaming"]
