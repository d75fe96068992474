"""Film catalogue jobs: clean film table with release year and genre names, lookups and year histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.columns import extract_year, flags_to_names
from tablelearn.session import run_folder, write_table
from tablelearn.sources.tables import read_table

_YEAR_SQL = """CASE WHEN regexp_full_match(CASE WHEN length(release_date) > 4 THEN right(release_date, 4)
                                        ELSE release_date END, '[+-]?[0-9]+')
          THEN coalesce(TRY_CAST(CASE WHEN length(release_date) > 4 THEN right(release_date, 4)
                                      ELSE release_date END AS INTEGER), 1900)
          ELSE 1900 END"""

_DICT_SQL = """SELECT genre_idx, min(genre) AS genre FROM genres
               WHERE genre <> '' AND genre_idx IS NOT NULL GROUP BY genre_idx"""


def genre_dictionary(genres: DataFrame) -> DataFrame:
    """Index to name, blank lines (empty name or no index) dropped; one name per index."""
    return (genres.filter((F.col("genre") != "") & F.col("genre_idx").isNotNull())
            .groupBy("genre_idx").agg(F.min("genre").alias("genre")))


def attach_genre_names(films: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``genres``: names of the flagged positions in index order (empty when none, null without flags).

    The dictionary names the positions of one film's flags, so it is no larger than a row and is inlined.
    """
    names = {r["genre_idx"]: r["genre"] for r in dictionary.where("genre_idx >= 0").collect()}
    return films.withColumn("genres", flags_to_names(F.col("genre_flags"), [names.get(i) for i in range(max(names, default=-1) + 1)]))


def clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    films = read_table(spark, data_dir, "films")
    dictionary = genre_dictionary(read_table(spark, data_dir, "genres"))
    with_names = attach_genre_names(films.select("item_id", "title", "release_date", "genre_flags"), dictionary)
    return with_names.select("item_id", "title", extract_year(F.col("release_date")).alias("release_year"), "genres")


INGEST_FILMS_SQL = f"""
WITH d AS ({_DICT_SQL})
SELECT f.item_id, f.title, {_YEAR_SQL} AS release_year,
       coalesce((SELECT list(d.genre ORDER BY d.genre_idx) FROM d
                 WHERE d.genre_idx < len(f.genre_flags) AND f.genre_flags[d.genre_idx + 1] = 1),
                CAST([] AS VARCHAR[])) AS genres
FROM films f
"""


def ingest_films(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean film table: id, title, release year (1900 when unusable) and genre names; written out."""
    out = out_dir or run_folder(spark, "ingest_films")
    return write_table(clean_films(spark, data_dir), f"{out}/films_clean")


FILM_TITLES_LOOKUP_SQL = """
SELECT r.item_id, coalesce(f.title, 'NA') AS title
FROM (SELECT DISTINCT item_id FROM ratings) r LEFT JOIN films f ON f.item_id = r.item_id
"""


def lookup_titles(ids: DataFrame, films: DataFrame, default: str = "NA") -> DataFrame:
    """Title of each id (first of equal-id rows), ``default`` when the catalogue lacks it."""
    titles = films.groupBy("item_id").agg(F.min("title").alias("title"))
    return ids.join(titles, "item_id", "left").withColumn("title", F.coalesce(F.col("title"), F.lit(default)))


def film_titles_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film id that occurs in the ratings (valid or not) with its title, 'NA' when unknown."""
    ids = read_table(spark, data_dir, "ratings").select("item_id").distinct()
    return lookup_titles(ids, read_table(spark, data_dir, "films").select("item_id", "title"))


FILM_RECORD_LOOKUP_SQL = "SELECT * FROM films WHERE item_id = (SELECT min(item_id) FROM films)"


def film_record_lookup(spark: SparkSession, data_dir: str, item_ids: Sequence[int] | None = None) -> DataFrame:
    """Full catalogue rows of the chosen ids (default: the smallest id), compared as integers."""
    films = read_table(spark, data_dir, "films")
    if item_ids is None:
        ids = films.agg(F.min("item_id").alias("item_id"))
    else:
        ids = spark.createDataFrame([(int(i),) for i in set(item_ids)], "item_id long")
    return films.join(ids, "item_id", "left_semi")


FILM_YEAR_COUNTS_SQL = f"""
SELECT count(*) AS n_films, count(*) FILTER (WHERE {_YEAR_SQL} <> 1900) AS n_with_year FROM films
"""


def film_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of films and of films with a usable release year (not 1900)."""
    year = extract_year(F.col("release_date"))
    return read_table(spark, data_dir, "films").agg(
        F.count(F.lit(1)).alias("n_films"), F.count_if(year != 1900).alias("n_with_year"))


FILM_AGE_HISTOGRAM_SQL = f"""
SELECT CAST(2017 - {_YEAR_SQL} AS INTEGER) AS age, count(*) AS n_films
FROM films WHERE {_YEAR_SQL} <> 1900 GROUP BY 1
"""


def film_age_histogram(spark: SparkSession, data_dir: str, as_of_year: int = 2017) -> DataFrame:
    """Films per age in years as of ``as_of_year``, over films with a usable release year."""
    year = extract_year(F.col("release_date"))
    films = read_table(spark, data_dir, "films").select(year.alias("year")).filter(F.col("year") != 1900)
    return films.groupBy((F.lit(as_of_year) - F.col("year")).cast("int").alias("age")) \
        .agg(F.count(F.lit(1)).alias("n_films"))
