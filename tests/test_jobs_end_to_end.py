"""Job-level behaviour on small data folders written by the tests."""

import pytest
from pyspark.sql import functions as F

from meteoframe.__main__ import main
from meteoframe.operators import AmbiguousMatch
from meteoframe.plans import gold_jobs, pipeline
from meteoframe.sources.raw import SnapshotMissing


def _copy_tables(spark, source_dir, target_dir, records):
    records.write.parquet(f"{target_dir}/weather_records.parquet")
    for name in ("snapshot_files", "city_zones"):
        spark.read.parquet(f"{source_dir}/{name}.parquet").write.parquet(f"{target_dir}/{name}.parquet")


def test_bronze_upsert_fails_when_a_dump_repeats_a_key_already_loaded(spark, small_dir, tmp_path):
    records = spark.read.parquet(f"{small_dir}/weather_records.parquet")
    files = spark.read.parquet(f"{small_dir}/snapshot_files.parquet")
    target_file = files.where("snapshot_date = '2024-04-07'").orderBy(F.desc("landed_at")).first()
    source_file = files.where("snapshot_date = '2024-04-12'").orderBy(F.desc("landed_at")).first()
    # A made-up re-send: one keyed reading of the first dump appears twice in the later dump.
    resent = (records.where((F.col("file_id") == target_file["file_id"]) & F.col("city").isNotNull()
                            & F.col("timestamp").isNotNull()).limit(1)
              .withColumn("file_id", F.lit(source_file["file_id"]))
              .withColumn("snapshot_date", F.lit("2024-04-12")))
    folder = str(tmp_path / "data")
    _copy_tables(spark, small_dir, folder, records.unionByName(resent).unionByName(resent))
    with pytest.raises(AmbiguousMatch):
        pipeline.load_bronze_upsert(spark, folder, root=str(tmp_path / "out"))


def test_command_line_runner_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "freshness")
    main(["gold_jobs.city_freshness", small_dir, out])
    written = spark.read.parquet(out)
    assert written.count() == gold_jobs.city_freshness(spark, small_dir).count() > 0


def test_landing_appends_its_counts_to_an_audit_table(spark, small_dir, tmp_path):
    root = str(tmp_path / "land")
    staged = pipeline.land_snapshot(spark, small_dir, run_date="2024-07-15", root=root)
    audit = spark.read.parquet(f"{root}/staging_audit").collect()
    assert len(audit) == 1
    assert audit[0]["rows_read"] == audit[0]["rows_written"] == audit[0]["rows_in_file"] == staged.count()


def test_command_line_sets_the_run_date(spark, small_dir, tmp_path):
    main(["pipeline.land_snapshot", small_dir, str(tmp_path / "landed"), "--set", "run_date=2024-03-10"])
    assert {r["run_date"] for r in spark.read.parquet(str(tmp_path / "landed")).collect()} == {"2024-03-10"}
    with pytest.raises(SnapshotMissing):  # today has no dump
        main(["pipeline.land_snapshot", small_dir, str(tmp_path / "today")])
