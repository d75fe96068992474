"""Streaming rating ingestion and per-day rating counts.

One micro-batch sink (``foreachBatch``) does the work of each batch:

1. Split the batch into valid rows and quarantined rows (with their reason).
2. Drop exact repeats within the batch, then anti-join the batch against the clean rows already
   written for the same months (partition-pruned), so repeats are dropped across batches too,
   however late they arrive. Nothing is dropped for lateness: there is no watermark.
3. Write the new clean rows (by month, in files of even size) and the quarantined rows under ``batch=<id>``,
   overwriting that folder.
4. Optionally recompute the daily counts of the months the batch touched and overwrite just those
   month partitions of the daily table.

Month partitions keep the folder count at about 12 per year per batch while still pruning the
anti-join and the daily refresh to the period a batch touches.

Source offsets and batch ids live in the checkpoint. A batch replayed after a failure has the same id
and the same rows; it ignores its own earlier output in step 2 and overwrites it in step 3, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tablelearn.plans.ratings import CLEAN_COLUMNS, RAW_COLUMNS, clean_ratings, quarantined_ratings
from tablelearn.session import run_folder
from tablelearn.sources.tables import SCHEMAS, table_path

CLEAN_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("rated_at", T.TimestampNTZType()),
    T.StructField("batch", T.LongType()), T.StructField("month", T.StringType()),
])


def month_of(ts):
    return F.date_format(ts, "yyyy-MM")


def read_rating_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating files appended to ``folder`` as a stream with the declared raw schema."""
    reader = spark.readStream.schema(SCHEMAS["ratings"])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def any_layout(data_dir: str) -> str:
    """Path of the ratings table for a stream, be it one file or a folder of files.

    A plain path would be taken for the root of partitions, which a single file can't be; a pattern is not.
    """
    return table_path(data_dir, "ratings").removesuffix("t") + "[t]"


def _existing(spark: SparkSession, path: str, schema: T.StructType | str = CLEAN_SCHEMA) -> DataFrame | None:
    """The table at ``path``; None if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def daily_counts(clean: DataFrame) -> DataFrame:
    """Per UTC day of ``rated_at``: rows, distinct users and mean rating."""
    return clean.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))


class RatingBatchSink:
    """``foreachBatch`` handler writing clean rows, quarantine and (optionally) daily counts."""

    def __init__(self, out: str, daily: bool = False):
        self.clean_path = f"{out}/ratings_clean"
        self.quarantine_path = f"{out}/quarantine"
        self.daily_path = f"{out}/daily_counts"
        self.daily = daily

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        quarantined_ratings(batch).write.mode("overwrite").parquet(f"{self.quarantine_path}/batch={batch_id}")
        rows = clean_ratings(batch).withColumn("month", month_of(F.col("rated_at"))).persist()
        months = [r["month"] for r in rows.select("month").distinct().collect()]
        if months:
            seen = _existing(spark, self.clean_path)
            if seen is not None:
                seen = seen.filter(F.col("month").isin(months) & (F.col("batch") != batch_id)) \
                    .select(*CLEAN_COLUMNS, "month")
                rows = rows.join(seen, on=CLEAN_COLUMNS + ["month"], how="left_anti")
        (rows.hint("rebalance", "month").write.mode("overwrite").partitionBy("month")
         .parquet(f"{self.clean_path}/batch={batch_id}"))
        if self.daily and months:
            touched = spark.read.schema(CLEAN_SCHEMA).parquet(self.clean_path).filter(F.col("month").isin(months))
            daily = daily_counts(touched).withColumn("month", F.date_format("day", "yyyy-MM"))
            (daily.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month").parquet(self.daily_path))
        rows.unpersist()
        batch.unpersist()


def run_rating_stream(spark: SparkSession, folder: str, out: str, pattern: str | None = None,
                      max_files_per_trigger: int | None = None, daily: bool = False,
                      checkpoint: str | None = None) -> None:
    """Process every rating file available under ``folder`` and stop (restartable from ``checkpoint``)."""
    stream = read_rating_stream(spark, folder, pattern, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(RatingBatchSink(out, daily))
             .option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_clean_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{out}/ratings_clean").select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType(SCHEMAS["ratings"].fields + [T.StructField("reason", T.StringType()),
                                                       T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out}/quarantine").select(*RAW_COLUMNS, "reason")


def read_daily(spark: SparkSession, out: str) -> DataFrame:
    schema = "day date, n_ratings bigint, n_users bigint, mean_rating double, month string"
    daily = _existing(spark, f"{out}/daily_counts", schema)
    if daily is None:  # no valid rating so far
        daily = spark.createDataFrame([], schema)
    return daily.select("day", "n_ratings", "n_users", "mean_rating")


def stream_ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ratings table into the clean ratings table and its quarantine; returns the clean table."""
    out = out_dir or run_folder(spark, "stream_ingest_ratings")
    run_rating_stream(spark, any_layout(data_dir), out, max_files_per_trigger=max_files_per_trigger)
    return read_clean_table(spark, out)


STREAM_INGEST_RATINGS_SQL = """
SELECT DISTINCT user_id, item_id, CAST(rating AS DOUBLE) AS rating,
       make_timestamp(rated_unix * 1000000) AS rated_at
FROM ratings WHERE rating BETWEEN 1 AND 5
"""

STREAM_DAILY_RATING_COUNTS_SQL = """
SELECT CAST(make_timestamp(rated_unix * 1000000) AS DATE) AS day, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5) GROUP BY 1
"""


def stream_daily_rating_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day counts, distinct raters and mean rating maintained from the ratings stream."""
    out = out_dir or run_folder(spark, "stream_daily_rating_counts")
    run_rating_stream(spark, any_layout(data_dir), out, max_files_per_trigger=max_files_per_trigger,
                      daily=True)
    return read_daily(spark, out)
