"""Jobs that begin with raw files: four delimited files joined into one ratings table, and a tree of messages.

Lines and ratings that can't be used go to quarantine tables with a reason; they change no other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.columns import extract_year, path_part
from tablelearn.plans.films import attach_genre_names, genre_dictionary
from tablelearn.plans.ratings import clean_ratings, quarantined_ratings
from tablelearn.session import run_folder, write_table
from tablelearn.sources.files import file_text, list_files, parse_once, read_files, scan_dictionary
from tablelearn.sources.tables import SCHEMAS


def ratings_from_files(spark: SparkSession, ratings: str, films: str, genres: str, members: str,
                       out_dir: str | None = None) -> DataFrame:
    """Clean ratings with title, release year and genres of the film and the occupation of the member.

    The arguments are paths of headerless text: ratings separated by tabs, the others by ``|``, with the columns
    of the tables of the same name and one field for each genre flag. A film without a line has the title 'NA'.
    Of several lines with the same id the first in order of their values counts.
    """
    out = out_dir or run_folder(spark, "ratings_from_files")
    sources = {"ratings": (ratings, "\t"), "films": (films, "|"), "members": (members, "|")}
    parsed = {name: parse_once(spark, path, SCHEMAS[name], sep, f"{out}/parsed_{name}") for name, (path, sep) in sources.items()}
    lines = {name: good for name, (good, _) in parsed.items()}
    bad = [malformed.withColumn("file", F.lit(name)) for name, (_, malformed) in parsed.items()]
    write_table(bad[0].unionByName(bad[1]).unionByName(bad[2]), f"{out}/malformed_lines")
    write_table(quarantined_ratings(lines["ratings"]), f"{out}/quarantined_ratings")

    named = attach_genre_names(lines["films"], genre_dictionary(scan_dictionary(spark, genres)))
    details = F.struct(F.col("title"), extract_year(F.col("release_date")).alias("release_year"), F.col("genres"))
    film = named.groupBy("item_id").agg(F.min(details).alias("film"))
    member = lines["members"].groupBy("user_id").agg(F.min("occupation").alias("occupation"))
    joined = clean_ratings(lines["ratings"]).join(film, "item_id", "left").join(member, "user_id", "left").select(
        "user_id", "item_id", "rating", "rated_at", F.coalesce("film.title", F.lit("NA")).alias("title"),
        "film.release_year", "film.genres", "occupation")
    return write_table(joined, f"{out}/ratings")


def post_corpus_from_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row per message file below ``folder``: its relative path, split, class, whole text and size.

    The class is the file's folder, and the split ('train' or 'test') the folder above.
    """
    out = out_dir or run_folder(spark, "post_corpus_from_files")
    files = read_files(list_files(spark, folder), folder)
    return write_table(files.select("path", path_part(F.col("path"), 3).alias("split"), path_part(F.col("path"), 2).alias("label"),
                                    file_text(F.col("content")).alias("text"), "n_bytes"), f"{out}/corpus")
