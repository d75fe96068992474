import os
import tempfile

from pyspark.sql import functions as F

from tablelearn.plans.ratings import clean_ratings, quarantined_ratings
from tablelearn.sources.tables import SCHEMAS, read_table
from tablelearn.streaming.ratings import (
    daily_counts,
    read_clean_table,
    read_daily,
    read_quarantine,
    run_rating_stream,
    stream_daily_rating_counts,
    stream_ingest_ratings,
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_with_restart_and_replay_equals_batch(spark, odd_dir):
    raw = read_table(spark, odd_dir, "ratings")
    src = tempfile.mkdtemp(prefix="rating-src-")
    out = tempfile.mkdtemp(prefix="rating-out-")
    ckpt = f"{out}/_ck"
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=3)
    parts[0].write.parquet(f"{src}/a")
    parts[1].write.parquet(f"{src}/b")
    # first run sees two deliveries, one file per micro-batch
    run_rating_stream(spark, f"{src}/*", out, max_files_per_trigger=1, daily=True, checkpoint=ckpt)
    # the last delivery repeats rows already seen and arrives after a restart
    parts[2].unionByName(parts[0].limit(50)).write.parquet(f"{src}/c")
    last = max(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):  # forget the last commit so that batch is replayed
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    run_rating_stream(spark, f"{src}/*", out, max_files_per_trigger=1, daily=True, checkpoint=ckpt)
    assert rows(read_clean_table(spark, out)) == rows(clean_ratings(raw))
    want_q = rows(quarantined_ratings(raw.unionByName(parts[0].limit(50))))
    got_q = rows(read_quarantine(spark, out))
    assert got_q == want_q
    assert rows(read_daily(spark, out)) == rows(daily_counts(clean_ratings(raw)).select(
        "day", "n_ratings", "n_users", "mean_rating"))


def test_ratings_in_one_file_and_in_many(spark, odd_dir):
    raw = read_table(spark, odd_dir, "ratings")
    folder = tempfile.mkdtemp(prefix="rating-parts-")
    raw.repartition(3).write.parquet(f"{folder}/ratings.parquet")
    want = rows(clean_ratings(raw))
    assert rows(stream_ingest_ratings(spark, odd_dir)) == want and rows(stream_ingest_ratings(spark, folder)) == want


def test_only_invalid_ratings_give_no_days(spark):
    folder = tempfile.mkdtemp(prefix="rating-invalid-")
    spark.createDataFrame([(1, 2, 9, 1_600_000_000)], SCHEMAS["ratings"]).write.parquet(f"{folder}/ratings.parquet")
    assert stream_daily_rating_counts(spark, folder).collect() == []
