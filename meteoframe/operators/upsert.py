"""Keyed upsert (merge) of one DataFrame into another.

``upsert(target, source, key)`` returns the table a MERGE with "update all
when matched, insert all when not matched" would leave:

* every source row;
* every target row whose key is NULL or matches no source key.

A matched key keeps only the source values (NULLs and audit instants
included); several target rows with one matched key collapse into the source
row.  NULL keys never match, so NULL-key rows are inserted on every run.
Two source rows sharing a key that exists in the target make the merge
ambiguous and raise :class:`AmbiguousMatch`; duplicate source rows with a new
key are both inserted.

The plan is an anti join of the target with the source keys and a union: no
row of the target is touched twice and Spark picks broadcast or sort-merge by
the measured size of the source keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class AmbiguousMatch(RuntimeError):
    """Two or more source rows share a key that exists in the target."""


def ambiguous_keys(target: DataFrame, source: DataFrame, key: str = "surrogate_key") -> DataFrame:
    """Source keys held by two or more source rows and present in the target."""
    repeated = (
        source.where(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    return repeated.join(target.select(key), key, "left_semi")


def upsert(target: DataFrame, source: DataFrame, key: str = "surrogate_key", check: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key`` (see module docstring)."""
    if check:
        clash = ambiguous_keys(target, source, key).take(1)
        if clash:
            raise AmbiguousMatch(
                f"source rows share key {clash[0][key]!r}, which exists in the target; the merge is ambiguous"
            )
    untouched = target.join(source.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return untouched.unionByName(source.select(*target.columns))


def replace_keys(target: DataFrame, source: DataFrame, key: str = "surrogate_key") -> DataFrame:
    """Merge in which one key may stand for several rows, as a city-day under
    two country spellings does: all target rows of a key that ``source`` holds
    give way to the source's rows of that key.  NULL counts as a key here, so
    repeating a merge changes nothing.  Store ``source`` first; it is read
    three times."""
    kept = target.join(source.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    if not source.where(F.col(key).isNull()).isEmpty():
        kept = kept.where(F.col(key).isNotNull())
    return kept.unionByName(source.select(*target.columns))


def upsert_outcomes(target: DataFrame, source: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """What an upsert would do, one row per outcome with a row count.

    Source rows are ``inserted`` (NULL key or key absent from the target),
    ``updated`` (the key matches target rows and the row differs from one of
    them in a ``compared`` column; NULL equals NULL and NaN equals NaN) or
    ``unchanged``.  Target rows whose key no source row has are ``untouched``.

    Target versions are reduced per key to their smallest and largest value
    struct, so every join side holds one row per key.
    """
    value = F.struct(*[F.col(c) for c in compared])
    versions = (
        target.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    )
    src = source.withColumn("_value", value)
    matched = src.join(versions, key, "left")
    outcome = (
        F.when(F.col("_low").isNull(), F.lit("inserted"))
        .when((F.col("_low") == F.col("_value")) & (F.col("_high") == F.col("_value")), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    source_side = matched.select(outcome.alias("outcome"))
    source_keys = source.where(F.col(key).isNotNull()).select(key)
    untouched = target.join(source_keys, key, "left_anti").select(F.lit("untouched").alias("outcome"))
    return source_side.unionByName(untouched).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
