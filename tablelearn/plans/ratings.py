"""Rating jobs: validated ingestion, latest-rating upsert and rating profiles.

Ingestion keeps every valid row once (exact repeats dropped, re-ratings kept) and sends invalid
rows, with a reason, to a quarantine table. The profile jobs all read the same clean rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.columns import timestamp_from_unix
from tablelearn.operators.numbering import rank_within
from tablelearn.operators.profile import count_by_key, top_n
from tablelearn.operators.upsert import merge_latest_ratings, open_latest_ratings
from tablelearn.plans import films
from tablelearn.session import run_folder, write_table
from tablelearn.sources.tables import read_table

RAW_COLUMNS = ["user_id", "item_id", "rating", "rated_unix"]
CLEAN_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]


def rating_is_valid(rating: str = "rating"):
    return F.col(rating).isNotNull() & F.col(rating).between(1, 5)


def quarantine_reason(rating: str = "rating"):
    return F.when(F.col(rating).isNull(), F.lit("null_rating")) \
        .when(~F.col(rating).between(1, 5), F.lit("rating_out_of_range"))


def _valid_once(raw: DataFrame) -> DataFrame:
    """Valid rows once each, and whether a row is the only one with ``new_pair`` among those of its user and film.

    Rows are dealt by user and film and sorted there, which takes less memory than tables of all rows seen so far: repeats
    are rare, so such tables would hold nearly every row.
    """
    pair = Window.partitionBy("user_id", "item_id").orderBy("rating", "rated_unix")
    place = raw.select(*RAW_COLUMNS).filter(rating_is_valid()).select(
        "*", (F.row_number().over(pair) == 1).alias("new_pair"),
        *[F.lag(c).over(pair).eqNullSafe(F.col(c)).alias(f"_same_{c}") for c in ("rating", "rated_unix")])
    return place.where("new_pair or not (_same_rating and _same_rated_unix)").select(*RAW_COLUMNS, "new_pair")


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Valid rows once each: exact repeats of all four raw columns dropped, re-ratings kept."""
    return _valid_once(raw).select("user_id", "item_id", F.col("rating").cast("double").alias("rating"),
                                   timestamp_from_unix(F.col("rated_unix")).alias("rated_at"))


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Every invalid row, repeats included, unchanged and with its reason."""
    return raw.select(*RAW_COLUMNS).filter(~rating_is_valid() | F.col("rating").isNull()) \
        .withColumn("reason", quarantine_reason())


def read_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(read_table(spark, data_dir, "ratings"))


INGEST_RATINGS_SQL = """
SELECT DISTINCT user_id, item_id, CAST(rating AS DOUBLE) AS rating,
       make_timestamp(rated_unix * 1000000) AS rated_at
FROM ratings WHERE rating BETWEEN 1 AND 5
"""


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw ratings, quarantine bad rows, drop exact repeats and write the clean table."""
    out = out_dir or run_folder(spark, "ingest_ratings")
    raw = read_table(spark, data_dir, "ratings")
    write_table(quarantined_ratings(raw), f"{out}/quarantine")
    return write_table(clean_ratings(raw), f"{out}/ratings_clean")


RATINGS_QUARANTINE_REPORT_SQL = """
SELECT 'null_rating' AS reason, count(*) AS n_rows FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'rating_out_of_range', count(*) FROM ratings WHERE rating < 1 OR rating > 5
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM ratings WHERE rating BETWEEN 1 AND 5)
  - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, rated_unix FROM ratings WHERE rating BETWEEN 1 AND 5))
"""


def ratings_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that ingestion leaves out, counted per reason: invalid ratings and exact repeats of valid rows.

    Each of the three reasons has a row, with 0 where nothing falls under it.
    """
    copies = read_table(spark, data_dir, "ratings").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    reason = quarantine_reason()
    counts = copies.agg(
        *[F.coalesce(F.sum(F.when(reason == name, F.col("n"))), F.lit(0)).alias(name)
          for name in ("null_rating", "rating_out_of_range")],
        F.coalesce(F.sum(F.when(reason.isNull(), F.col("n") - 1)), F.lit(0)).alias("exact_repeat"))
    return counts.unpivot([], counts.columns, "reason", "n_rows")


RATINGS_UPSERT_LATEST_SQL = """
WITH v AS (SELECT DISTINCT user_id, item_id, rating, rated_unix FROM ratings WHERE rating BETWEEN 1 AND 5)
SELECT user_id, item_id, CAST(arg_max(rating, rated_unix * 10 + rating) AS DOUBLE) AS rating,
       make_timestamp(max(rated_unix) * 1000000) AS rated_at, count(*) AS n_versions
FROM v GROUP BY user_id, item_id
"""


def ratings_upsert_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          num_batches: int = 1) -> DataFrame:
    """Merge the valid ratings into the latest-rating table in ``out_dir``, in ``num_batches`` successive merges.

    The table is begun if there is none yet.
    """
    out = out_dir or run_folder(spark, "ratings_upsert_latest")
    raw = read_table(spark, data_dir, "ratings")
    done, state = open_latest_ratings(spark, out)
    for b in range(num_batches):
        batch = raw if num_batches == 1 else raw.filter(
            F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(num_batches)) == b)
        state = merge_latest_ratings(spark, state, batch, f"{out}/v{done + b}")
    return state.latest


USER_PROFILE_SQL = """
SELECT count(*) AS n_users,
       count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS n_genders,
       count(DISTINCT occupation) + max(CASE WHEN occupation IS NULL THEN 1 ELSE 0 END) AS n_occupations,
       count(DISTINCT zip_code) + max(CASE WHEN zip_code IS NULL THEN 1 ELSE 0 END) AS n_zip_codes
FROM members
"""


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact distinct genders, occupations and postal codes of the members."""
    from tablelearn.operators.profile import count_distinct_values

    members = read_table(spark, data_dir, "members")
    prof = count_distinct_values(members, ["gender", "occupation", "zip_code"],
                                 ["n_genders", "n_occupations", "n_zip_codes"])
    return prof.select(F.col("n_rows").alias("n_users"), "n_genders", "n_occupations", "n_zip_codes")


OCCUPATION_COUNTS_SQL = "SELECT occupation, count(*) AS n_users FROM members GROUP BY occupation"


def occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per stored occupation value (exact comparison; nulls form one group)."""
    return count_by_key(read_table(spark, data_dir, "members").select("occupation"), "occupation", "n_users")


_CLEAN_SQL = f"({INGEST_RATINGS_SQL})"

RATING_PROFILE_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating
FROM {_CLEAN_SQL}
"""


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of clean ratings, users and films; min, max, true mean and population deviation."""
    r = read_clean_ratings(spark, data_dir)
    return r.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.avg("rating").alias("mean_rating"), F.stddev_pop("rating").alias("stddev_rating"),
    )


RATING_HISTOGRAM_SQL = f"SELECT rating, count(*) AS n_ratings FROM {_CLEAN_SQL} GROUP BY rating"


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per rating value."""
    return count_by_key(read_clean_ratings(spark, data_dir), "rating", "n_ratings")


RATINGS_PER_USER_SQL = f"SELECT user_id, count(*) AS n_ratings FROM {_CLEAN_SQL} GROUP BY user_id"


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings given by each user that has any."""
    return count_by_key(read_clean_ratings(spark, data_dir).select("user_id"), "user_id", "n_ratings")


RATING_COUNT_FOR_USERS_SQL = f"""
WITH ids AS (SELECT min(user_id) AS user_id FROM members UNION SELECT 789)
SELECT ids.user_id, count(c.user_id) AS n_ratings
FROM ids LEFT JOIN {_CLEAN_SQL} c ON c.user_id = ids.user_id GROUP BY ids.user_id
"""


def rating_count_for_users(spark: SparkSession, data_dir: str, user_ids: Sequence[int] | None = None) -> DataFrame:
    """Clean ratings of each chosen user, 0 for users with none.

    Default: the smallest member id and the id 789.
    """
    if user_ids is None:
        ids = read_table(spark, data_dir, "members").agg(F.min("user_id").alias("user_id")) \
            .unionByName(spark.createDataFrame([(789,)], "user_id long"))
    else:
        ids = spark.createDataFrame([(int(u),) for u in user_ids], "user_id long")
    ids = ids.filter(F.col("user_id").isNotNull()).distinct()
    counts = count_by_key(read_clean_ratings(spark, data_dir).select("user_id")
                          .join(ids, "user_id", "left_semi"), "user_id", "n_ratings")
    return ids.join(counts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n_ratings"), F.lit(0)).cast("long").alias("n_ratings"))


TOP_RATERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS rank, user_id, n_ratings
FROM ({RATINGS_PER_USER_SQL}) ORDER BY n_ratings DESC, user_id LIMIT 5
"""


def top_raters(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` users with the most clean ratings, ties to the smaller id."""
    per_user = ratings_per_user(spark, data_dir)
    ranked = top_n(per_user, n, [F.col("n_ratings").desc(), F.col("user_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "user_id", "n_ratings")


USER_RATING_HISTORY_SQL = f"""
WITH c AS {_CLEAN_SQL},
     chosen AS (SELECT user_id FROM c GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, item_id, rating DESC) AS INTEGER)
       AS rank, item_id, rating, rated_at
FROM c WHERE user_id IN (SELECT user_id FROM chosen)
"""


def user_rating_history(spark: SparkSession, data_dir: str, user_ids: Sequence[int] | None = None) -> DataFrame:
    """Every clean rating of the chosen users, newest first, numbered per user.

    Default: the user with the most clean ratings. Ranking a user with a very large history is
    spread over many tasks (see :func:`rank_within`).
    """
    clean = read_clean_ratings(spark, data_dir)
    if user_ids is None:
        ids = top_n(count_by_key(clean.select("user_id"), "user_id", "n"), 1,
                    [F.col("n").desc(), F.col("user_id").asc()]).select("user_id")
    else:
        ids = spark.createDataFrame([(int(u),) for u in set(user_ids)], "user_id long")
    chosen = clean.join(ids, "user_id", "left_semi")
    ranked = rank_within(chosen, ["user_id"],
                         [F.col("rated_at").desc(), F.col("item_id").asc(), F.col("rating").desc()])
    return ranked.select("user_id", "rank", "item_id", "rating", "rated_at")


GENRE_RATINGS_BY_OCCUPATION_SQL = f"""
SELECT m.occupation, g.genre, count(*) AS n_ratings, count(DISTINCT c.user_id) AS n_users, avg(c.rating) AS mean_rating
FROM {_CLEAN_SQL} c
JOIN (SELECT item_id, unnest(genres) AS genre FROM ({films.INGEST_FILMS_SQL})) g ON g.item_id = c.item_id
LEFT JOIN members m ON m.user_id = c.user_id
GROUP BY m.occupation, g.genre
"""


def genre_ratings_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings, raters and mean rating per occupation and film genre.

    A rating counts under each genre of its film. Raters who aren't members or have no occupation form one group.
    Ratings are summed per user and genre first, so each user joins the members with one row per genre.
    """
    genres = films.clean_films(spark, data_dir).select("item_id", F.explode("genres").alias("genre"))
    per_user = read_clean_ratings(spark, data_dir).join(genres, "item_id").groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    members = read_table(spark, data_dir, "members").select("user_id", "occupation")
    return per_user.join(members, "user_id", "left").groupBy("occupation", "genre").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


FILM_RATING_SUMMARY_SQL = f"""
SELECT c.item_id, coalesce(f.title, 'NA') AS title, count(*) AS n_ratings, avg(c.rating) AS mean_rating,
       count(DISTINCT c.user_id) AS n_users
FROM {_CLEAN_SQL} c LEFT JOIN films f ON f.item_id = c.item_id
GROUP BY c.item_id, f.title
"""


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated film: title ('NA' when unknown), clean ratings, mean rating and distinct raters.

    The per-film aggregate is partial on the map side, so a film holding a large share of all
    ratings does not land in one task; titles are attached after the aggregate.
    """
    from tablelearn.plans.films import lookup_titles

    per_film = _valid_once(read_table(spark, data_dir, "ratings")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("new_pair") & F.col("user_id").isNotNull()).alias("n_users"))
    titled = lookup_titles(per_film, read_table(spark, data_dir, "films").select("item_id", "title"))
    return titled.select("item_id", "title", "n_ratings", "mean_rating", "n_users")
