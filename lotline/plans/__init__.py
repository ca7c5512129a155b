"""The vehicle-listings recipe: bronze, silver and gold layers, analyses,
models and the named jobs that run them over a dataset folder.

Every job function takes ``(spark, data_dir)``, reads the Parquet tables in
``data_dir`` and returns a DataFrame. Jobs that land a layer write it through
a ``LayerStore`` and return the table read back.
"""
