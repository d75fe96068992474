import pytest
from pyspark.sql import functions as F
from tablelearn.operators.encoding import category_table, sparse_one_hot


def test_any_number_of_values(spark):
    n = 200_000
    df = spark.range(n + 2).select("id", F.when(F.col("id") < n, F.concat(F.lit("user"), "id")).alias("name"), (F.col("id") % 2).alias("odd"))
    table = category_table(df, ["odd", "name"]).persist()
    got = sparse_one_hot(df, table, ["odd", "name"])
    seen = got.agg(F.count_distinct(F.get("positions", F.lit(1))), F.max(F.get("positions", F.lit(1))), F.count_if(F.size("positions") == 1), F.count("*")).first()
    assert tuple(seen) == (n, n + 1, 2, n + 2)
    order = [r["name"] for r in got.where("size(positions) = 2").orderBy(F.get("positions", F.lit(1))).select("row.name").limit(50).collect()]
    assert order == sorted(f"user{i}" for i in range(n))[:50]
    table.unpersist()


def test_unknown_values_nulls_and_empty_tables(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 2.0), ("new", 3.0)], "c string, x double")
    index = category_table(df.where("x < 3"), ["c"])
    assert sorted((r["row"]["x"], r["positions"], r["values"]) for r in sparse_one_hot(df, index, ["c"], ["x"]).collect()) == [
        (1.0, [0, 1], [1.0, 1.0]), (2.0, [1], [2.0]), (3.0, [1], [3.0])]
    assert category_table(df.limit(0), ["c"]).collect() == [] == sparse_one_hot(df.limit(0), index, ["c"]).collect()
