"""Scalable row numbering, ranking within groups and repeatable hold-out splits.

Numbering uses range partitioning on the sort keys: each partition is sorted locally, the
per-partition row counts (one number per partition) give each partition's starting offset,
and every row's index is that offset plus its position in the partition. There is no
single-partition window, and a group holding a large share of all rows is spread over many
range partitions by its secondary sort keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import hash_fraction


def _num_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ``order`` with no gaps.

    Rows that tie on every order key get consecutive indices in an unspecified order, so the
    order should end in a unique key when the result must be repeatable.
    """
    n = num_partitions or _num_partitions(df)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1) \
        if offsets else F.lit(0).cast("long")
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ranged.withColumn(name, offset_of + position).drop("_pid", "_mid")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``keys`` in ``order`` (ties broken arbitrarily).

    Built from one global :func:`row_index` and each group's first index, so a very large
    group is ranked by many tasks rather than sorted in one.
    """
    indexed = row_index(df, [F.col(k).asc_nulls_first() for k in keys] + list(order), name="_gidx")
    first = indexed.groupBy(*keys).agg(F.min("_gidx").alias("_first")) \
        .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_first")
    joined = indexed.join(first, on=[F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    return joined.select(*df.columns, (F.col("_gidx") - F.col("_first") + 1).cast("int").alias(name))


def sample_predicate(key: Column, fraction: float = 0.2, seed: int = 42) -> Column:
    """True for a repeatable, partitioning-independent Bernoulli sample of about ``fraction``."""
    return hash_fraction(seed, key) < F.lit(float(fraction))


def holdout_split(df: DataFrame, order: Sequence[Column], fraction: float = 0.2, seed: int = 42,
                  index_name: str = "row_index") -> DataFrame:
    """Number rows in ``order`` without gaps and flag a repeatable test set of about ``fraction``.

    The test flag is a filter on a hash of the row index, so train and test are disjoint, cover
    every row, and are produced without a shuffle of their own.
    """
    indexed = row_index(df, order, name=index_name)
    return indexed.withColumn("is_test", sample_predicate(F.col(index_name), fraction, seed))
