"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

A data folder contains the delivery tables `meter_files`, `catalog_files`, `portfolio_files` and
`adhoc_files`, and the raw layer `landed_channels`, each as `<name>.parquet`. Queries that write
tables use a new database in the shared checkpoint folder, so they never modify existing tables.
"""
