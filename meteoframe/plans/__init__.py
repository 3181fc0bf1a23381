"""Stage compositions and the ready-made jobs.

Each job is a function ``job(spark, data_dir, **parameters) -> DataFrame``
where ``data_dir`` holds the raw tables (``weather_records.parquet``,
``snapshot_files.parquet``, ``city_zones.parquet``).
"""
