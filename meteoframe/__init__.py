"""meteoframe: a Spark-native pipeline for city weather readings.

Raw daily dumps of weather readings are landed with lineage, keyed and kept
as a bronze history, quality-flagged and reduced to one reading per city and
UTC hour (silver), aggregated per city and local 06:00 business day (gold),
and published as BI rows and reports.  Every step is an ordinary DataFrame
transformation so Catalyst plans it and the work scales with the cluster.

Subpackages:

* ``functions`` -- column expressions (keys, time zones, quality rules,
  exact rounded means, bands).
* ``sources``   -- reading the raw tables and writing layer tables.
* ``operators`` -- DataFrame operators (upsert, first-per-bucket, daily
  statistics, series, approximate and learned summaries).
* ``plans``     -- the stage compositions and the ready-made jobs, each a
  function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of landing and upserting.
"""

from meteoframe.session import use_utc, scratch_root

__all__ = ["use_utc", "scratch_root"]
