"""Dated dumps loaded into existing tables, and a faulty one taken out again."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from meteoframe.plans import refresh
from meteoframe.plans.catch_up import catch_up_dated_dumps
from meteoframe.plans.derived import Layers
from meteoframe.schema import RAW_COLUMNS
from meteoframe.sources.raw import SnapshotMissing
from test_refresh import PROCESSING, READINGS, _reading, _same, _write


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_folders_are_loaded_once_and_other_days_left_alone(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "tables")
    dump = lambda day, *readings: spark.createDataFrame(list(readings), READINGS).select(*RAW_COLUMNS).write.parquet(f"{landing}/{day}")
    assert not os.path.exists(root)
    dump("2024-01-21", _reading("Perth", 1, 10.0, "", 1), _reading("Perth", 1, 11.0, "", 1), _reading("Perth", 200, 12.0, "", 1))
    dump("2024-01-22")
    os.mkdir(f"{landing}/notes")
    found = [tuple(r) for r in catch_up_dated_dumps(spark, landing, root).collect()]
    assert found == [("2024-01-21", 3, 0, 3, 2, 2), ("2024-01-22", 0, 0, 3, 2, 2)]
    other_days = {f: t for f, t in _files(f"{root}/silver").items() if "_day=2024-01-28" in f}
    dump("2024-01-23", _reading("Perth", 1, 20.0, "", 1), _reading("Perth", 2, 30.0, "", 1), _reading(None, 2, 5.0, "", 1))
    assert [tuple(r) for r in catch_up_dated_dumps(spark, landing, root).collect()] == [("2024-01-23", 3, 2, 4, 4, 3)]
    after = _files(root)
    assert other_days and all(after[f] == t for f, t in other_days.items())
    assert catch_up_dated_dumps(spark, landing, root).collect() == [] and _files(root) == after
    gold = refresh.Warehouse(root).table("gold").read(spark)
    assert sorted(r["avg_temperature"] for r in gold.collect()) == [5.0, 12.0, 25.0]


def test_withdrawn_dump_leaves_what_a_rebuild_without_it_gives(spark, odd_dir, tmp_path):
    run_date, root = "2024-07-15", str(tmp_path / "tables")
    changes = refresh.withdraw_run_date(spark, odd_dir, run_date, root=root)
    layers = Layers.open(spark, odd_dir)
    others = replace(layers.tables, files=layers.tables.files.where(F.col("snapshot_date") != run_date))
    rebuilt = Layers(spark, others, layers.now)
    warehouse = refresh.Warehouse(root)
    for name in refresh.LAYERS:
        assert _same(warehouse.table(name).read(spark), getattr(rebuilt, name).drop(*PROCESSING)), name
    assert changes.count() > 0 and _same(changes, refresh.gold_changes(layers.gold, rebuilt.gold))


def test_missing_dump_changes_nothing(spark, tmp_path):
    folder, root = str(tmp_path / "in"), tmp_path / "out"
    _write(spark, folder, [_reading("Perth", 1, 10.0, "2024-01-22", 1)], [(1, "2024-01-22", 1)])
    with pytest.raises(SnapshotMissing):
        refresh.withdraw_run_date(spark, folder, "2024-01-23", root=str(root))
    assert not root.exists()


def test_withdrawing_the_only_dump_of_a_day_empties_it(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    readings = [_reading("Perth", 1, 10.0, "2024-01-22", 1), _reading("Perth", 1, 12.0, "2024-01-23", 2), _reading("Perth", 90, 15.0, "2024-01-23", 2)]
    _write(spark, folder, readings, [(1, "2024-01-22", 1), (2, "2024-01-23", 2)])
    found = sorted(tuple(r)[3:] for r in refresh.withdraw_run_date(spark, folder, "2024-01-23", root=root).collect())
    assert found == [("changed", 1, 1, 12.0, 10.0), ("removed", 1, 0, 15.0, None)]
    refresh.daily_refresh(spark, folder, refresh.Warehouse(root), "2024-01-23")
    assert [r["temperature"] for r in refresh.Warehouse(root).table("bronze").read(spark).collect()] == [10.0]
