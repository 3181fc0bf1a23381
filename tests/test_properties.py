"""Properties of the merge and of the one-row-per-group choice on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoframe.operators import first_per_group, upsert

keys = st.sampled_from(["a", "b", "c", "d", None])
values = st.one_of(st.none(), st.integers(-5, 5))
rows = st.lists(st.tuples(keys, values), max_size=12)
unique_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]), values), max_size=5,
                       unique_by=lambda r: r[0])

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, data):
    return spark.createDataFrame(data, "surrogate_key string, v int")


def _sorted(df):
    return sorted((r["surrogate_key"] or "", -99 if r["v"] is None else r["v"]) for r in df.collect())


@SETTINGS
@given(target=rows, source=unique_rows)
def test_upserting_twice_equals_upserting_once(spark, target, source):
    once = upsert(_df(spark, target), _df(spark, source))
    twice = upsert(once, _df(spark, source))
    assert _sorted(once) == _sorted(twice)


@SETTINGS
@given(target=rows, source=unique_rows)
def test_upsert_keeps_every_source_row_and_unmatched_target_rows(spark, target, source):
    merged = _sorted(upsert(_df(spark, target), _df(spark, source)))
    source_keys = {k for k, _ in source}
    expected = sorted([(k or "", -99 if v is None else v) for k, v in target if k is None or k not in source_keys]
                      + [(k, -99 if v is None else v) for k, v in source])
    assert merged == expected


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 3), values), max_size=20),
       parts=st.integers(1, 5))
def test_first_per_group_keeps_one_row_per_group_whatever_the_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "g string, h int, v int").repartition(parts)
    first = first_per_group(df, ["g", "h"], [F.col("v")])
    got = sorted((r["g"] or "", r["h"], -99 if r["v"] is None else r["v"]) for r in first.collect())
    groups = {}
    for g, h, v in data:
        groups.setdefault((g or "", h), []).append(v)
    want = sorted((g, h, min((x for x in vs if x is not None), default=-99)) for (g, h), vs in groups.items())
    assert got == want
