from pyspark.sql import functions as F

from tablelearn.plans import ratings

ROWS = [(1, 7, 3, 50), (1, 7, 3, 50), (1, 7, 3, 60), (1, 7, 4, 50), (2, 7, 5, 50), (2, 8, 0, 50), (2, 8, None, 50), (None, 7, 2, 50),
        (None, 7, 2, 50), (3, None, 1, 50), (3, None, 1, 50)]


def test_repeats_are_dropped_without_a_table_of_all_rows(spark):
    clean = ratings.clean_ratings(spark.createDataFrame(ROWS, "user_id long, item_id long, rating int, rated_unix long"))
    got = sorted(map(tuple, clean.select("user_id", "item_id", "rating", F.unix_timestamp(F.col("rated_at").cast("timestamp"))).collect()), key=repr)
    assert got == sorted({r for r in ROWS if r[2] in range(1, 6)}, key=repr)
    assert "Aggregate" not in clean._jdf.queryExecution().executedPlan().toString()


def test_film_summary_counts_each_rater_once_in_one_aggregate(spark, tmp_path):
    spark.createDataFrame(ROWS, "user_id long, item_id long, rating int, rated_unix long").write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([(7, "Seven")], "item_id long, title string").write.parquet(f"{tmp_path}/films.parquet")
    summary = ratings.film_rating_summary(spark, str(tmp_path))
    assert {tuple(r) for r in summary.collect()} == {(7, "Seven", 5, 3.4, 2), (None, "NA", 1, 1.0, 1)}
    assert "distinct" not in summary._jdf.queryExecution().optimizedPlan().toString().lower()
