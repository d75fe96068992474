"""Feature encoding: category index tables, full one-hot blocks and raw numeric feature arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.operators.joins import join_frequent_apart
from tablelearn.operators.numbering import row_index
from tablelearn.session import run_folder, write_table

# An index wider than this makes no sensible dense row; fitting refuses it rather than pulling an
# unbounded table to the driver. ``category_table`` and ``sparse_one_hot`` take any number of values.
MAX_INDEX_ROWS = 100_000


@dataclass
class CategoryIndex:
    """Per column, its values (as strings) in index order, and each column's block offset."""
    columns: list[str]
    values: dict[str, list[str]]
    offsets: dict[str, int]

    @property
    def width(self) -> int:
        return sum(len(v) for v in self.values.values())

    def table(self, spark) -> DataFrame:
        rows = [(c, v, i, self.offsets[c]) for c in self.columns for i, v in enumerate(self.values[c])]
        return spark.createDataFrame(rows, "column string, value string, idx int, offset int")


def category_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, idx, offset, n): the same index as a table of any size, with the rows that have each value.

    Values are strings numbered from 0 in string order within their column; ``offset`` counts the values of all earlier columns.
    Nulls have no place in it.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for i, c in enumerate(cols)]))
    counts = df.select(pairs.alias("p")).select("p.*").where("value is not null").groupBy("place", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    numbered = row_index(counts, [F.col("place"), F.col("value")], "position")
    offsets = numbered.groupBy(F.col("column").alias("_column")).agg(F.min("position").alias("offset"))  # one row for each column
    return numbered.join(F.broadcast(offsets), F.col("column") == F.col("_column")).select(
        "column", "value", (F.col("position") - F.col("offset")).cast("int").alias("idx"), F.col("offset").cast("int").alias("offset"), "n")


def sparse_one_hot(df: DataFrame, index: DataFrame, cols: Sequence[str], numeric: Sequence[str] = ()) -> DataFrame:
    """Each row of ``df`` as ``row`` with the ``positions`` and ``values`` of its one-hot vector.

    ``index`` is a :func:`category_table` of ``cols``; the ``numeric`` columns follow its last position. Rows meet the index by
    a join, so a column may have any number of values. A null, or a value that the index lacks, has no position.
    """
    # Written once, so that row numbers stay as they are.
    rows = write_table(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")), run_folder(df.sparkSession, "one-hot"))
    key = F.concat_ws("\0", "column", "value")
    cells = F.array(*[F.concat(F.lit(f"{c}\0"), F.col(f"row.{c}").cast("string")) for c in cols])
    cells = rows.select("id", F.explode(F.array_compact(cells)).alias("cell"))
    lookup = index.select(key.alias("cell"), (F.col("offset") + F.col("idx")).alias("position"), "n")
    found = join_frequent_apart(cells, lookup, "cell", "n").where("position is not null")
    hot = found.groupBy("id").agg(F.sort_array(F.collect_list("position")).alias("hot"))
    width = index.count()
    hot_or_none = F.coalesce("hot", F.array().cast("array<int>"))
    return rows.join(hot, "id", "left").select(
        "row", F.concat(hot_or_none, F.array(*[F.lit(width + i) for i in range(len(numeric))]).cast("array<int>")).alias("positions"),
        F.concat(F.transform(hot_or_none, lambda _: F.lit(1.0)), F.array(*[F.col(f"row.{c}").cast("double") for c in numeric]).cast("array<double>")).alias("values"))


def fit_category_index(df: DataFrame, cols: Sequence[str]) -> CategoryIndex:
    """Distinct values of each column written as strings, sorted as strings, numbered from 0.

    The distinct (column, value) pairs are found in one aggregate over the rows.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    distinct = df.select(pairs.alias("p")).select("p.column", "p.value").distinct()
    ranked = distinct.withColumn("idx", F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1)
    rows = ranked.limit(MAX_INDEX_ROWS + 1).collect()
    if len(rows) > MAX_INDEX_ROWS:
        raise ValueError(f"category index wider than {MAX_INDEX_ROWS}")
    values: dict[str, list[str]] = {c: [] for c in cols}
    for r in sorted(rows, key=lambda r: (r["column"], r["idx"])):
        values[r["column"]].append(r["value"])
    offsets, total = {}, 0
    for c in cols:
        offsets[c] = total
        total += len(values[c])
    return CategoryIndex(list(cols), values, offsets)


def one_hot_features(index: CategoryIndex, numeric: Sequence[str]) -> Column:
    """Dense array: each column's full one-hot block (no level dropped), then the numeric columns."""
    cells: list[Column] = []
    for c in index.columns:
        text = F.col(c).cast("string")
        cells += [F.when(text == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in index.values[c]]
    cells += [F.col(n).cast("double") for n in numeric]
    return F.array(*cells)


def raw_features(cols: Sequence[str]) -> Column:
    """The columns as plain doubles, category codes kept as their numeric values."""
    return F.array(*[F.col(c).cast("double") for c in cols])
