"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more fact rows than this is spread over several tasks. The
# number of such keys is at most (fact rows / HOT_KEY_ROWS), which bounds
# the broadcast list of hot keys.
HOT_KEY_ROWS = 5_000_000
# Number of tasks a hot key is spread over.
HOT_KEY_BUCKETS = 64
# Session settings that replace the two defaults above, to size them for one
# cluster (more executors warrant a lower threshold and more buckets).
HOT_KEY_ROWS_CONF = "grantlens.skew.hotKeyRows"
HOT_KEY_BUCKETS_CONF = "grantlens.skew.hotKeyBuckets"


def _setting(df: DataFrame, name: str, default: int) -> int:
    """Integer session setting ``name``, or ``default`` when it is unset."""
    value = df.sparkSession.conf.get(name, None)
    return int(value) if value else default


def hot_keys(source: DataFrame, key: str, hot_rows: int | None = None) -> DataFrame:
    """Keys with more than ``hot_rows`` rows in ``source`` (partially
    aggregated count; at most rows/hot_rows keys). The default is the
    session setting :data:`HOT_KEY_ROWS_CONF`, else :data:`HOT_KEY_ROWS`."""
    hot_rows = _setting(source, HOT_KEY_ROWS_CONF, HOT_KEY_ROWS) if hot_rows is None else hot_rows
    return source.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > hot_rows).select(key)


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    spread_by: Sequence[str],
    hot_rows: int | None = None,
    buckets: int | None = None,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Inner join of ``facts`` to ``dim`` (unique on ``key``) in which a hot
    key is spread over ``buckets`` tasks instead of one.

    Hot keys are those with more than ``hot_rows`` rows in ``hot_source``
    (default ``facts``; any superset of the fact rows per key will do, such
    as the raw rows before a dedupe). A hot key's fact rows get a salt from
    a hash of ``spread_by`` (deterministic, so a re-run task sends every row
    to the same place), its dim row is repeated once per salt, and the join
    runs on (key, salt). Other keys keep salt 0 and join as usual. The
    result equals the plain join. ``buckets`` defaults to the session
    setting :data:`HOT_KEY_BUCKETS_CONF`, else :data:`HOT_KEY_BUCKETS`.
    """
    buckets = _setting(facts, HOT_KEY_BUCKETS_CONF, HOT_KEY_BUCKETS) if buckets is None else buckets
    hot = F.broadcast(hot_keys(hot_source if hot_source is not None else facts, key, hot_rows).withColumn("_hot", F.lit(True)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets)).cast("int")
    salted_facts = facts.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0))
    ).drop("_hot")
    salted_dim = dim.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    return salted_facts.join(salted_dim, [key, "_salt"]).drop("_salt")
