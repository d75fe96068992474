from pyspark.sql import functions as F

from tablelearn.operators.numbering import holdout_split, rank_within, row_index


def test_row_index_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    got = row_index(df, [F.col("k")], num_partitions=6).collect()
    pairs = sorted((r["row_index"], r["k"]) for r in got)
    assert [i for i, _ in pairs] == list(range(5000))
    assert [k for _, k in pairs] == sorted(k for _, k in pairs)


def test_row_index_independent_of_input_partitioning(spark):
    df = spark.range(0, 999).select(F.col("id").alias("k"))
    a = {r["k"]: r["row_index"] for r in row_index(df.repartition(3), [F.col("k")]).collect()}
    b = {r["k"]: r["row_index"] for r in row_index(df.repartition(11), [F.col("k")], num_partitions=2).collect()}
    assert a == b


def test_rank_within_heavy_group(spark):
    rows = [(1, i) for i in range(3000)] + [(2, i) for i in range(5)] + [(None, 9)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = rank_within(df, ["g"], [F.col("v").desc()]).collect()
    by = {}
    for r in got:
        by.setdefault(r["g"], []).append((r["rank"], r["v"]))
    assert sorted(by[1]) == [(i + 1, 2999 - i) for i in range(3000)]
    assert sorted(by[2]) == [(i + 1, 4 - i) for i in range(5)]
    assert by[None] == [(1, 9)]


def test_holdout_split_is_disjoint_and_exhaustive(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("instant"))
    s = holdout_split(df, [F.col("instant")], 0.2, 42)
    n_test = s.filter("is_test").count()
    assert s.count() == 2000 and 300 < n_test < 500
    again = holdout_split(df.repartition(7), [F.col("instant")], 0.2, 42)
    assert sorted(map(tuple, s.select("instant", "is_test").collect())) == \
        sorted(map(tuple, again.select("instant", "is_test").collect()))
