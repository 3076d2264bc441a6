"""End-to-end jobs: each reads a data folder of raw tables and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file or
folder per raw table (``visits.parquet``, ``city_catalog.parquet``, ...).
"""
