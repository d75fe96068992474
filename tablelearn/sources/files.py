"""File sources: headerless delimited text, trees of whole files, and file listings.

File trees are walked and read by tasks through ``pyarrow.fs``, so every executor must reach the folder (a
shared mount, HDFS with libhdfs, S3 or GCS). Unlike Spark's own readers they take every file: empty ones,
and those whose names start with a dot or an underscore. Paths keep the characters of the file names.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.columns import is_finite_decimal
from tablelearn.session import run_folder, write_table

#: Bytes of files that one task reads, and that it hands on at once.
TASK_BYTES, BATCH_BYTES = 128 << 20, 16 << 20


def _parsed_lines(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    """(line, row, reason) of each line; ``reason`` is null for well-formed ones."""
    fields = F.split(F.col("value"), re.escape(sep), -1)
    lists = [i for i, f in enumerate(schema.fields) if isinstance(f.dataType, T.ArrayType)]
    n_single = len(schema.fields) - len(lists)
    fits = F.size(fields) >= n_single if lists else F.size(fields) == n_single
    values, good = [], []

    def value(text: Column, kind: T.DataType) -> Column:
        return text if isinstance(kind, T.StringType) else F.when(text != "", text.try_cast(kind))

    def readable(text: Column, kind: T.DataType) -> Column:
        if isinstance(kind, T.StringType):
            return F.lit(True)
        number = is_finite_decimal(text) if isinstance(kind, (T.DoubleType, T.FloatType)) else text.rlike(r"^[+-]?[0-9]+\z")
        return (text == "") | (number & text.try_cast(kind).isNotNull())

    for i, f in enumerate(schema.fields):
        if i in lists:
            items, kind = F.slice(fields, i + 1, F.greatest(F.size(fields) - n_single, F.lit(0))), f.dataType.elementType
            values.append(F.transform(items, lambda x: value(x, kind)).alias(f.name))
            good.append(F.forall(items, lambda x: readable(x, kind)))
        else:
            text = F.get(fields, F.lit(i)) if not lists or i < lists[0] else F.get(fields, F.size(fields) - (len(schema.fields) - i))
            values.append(value(text, f.dataType).alias(f.name))
            good.append(readable(text, f.dataType))
    reason = F.when(~fits, F.lit("wrong_width")).when(~reduce(Column.__and__, good), F.lit("bad_number"))
    return spark.read.text(path).select(F.col("value").alias("line"), F.struct(*values).alias("row"), reason.alias("reason"))


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    """Read the well-formed lines of headerless ``sep``-separated text with a declared schema.

    Each line is split at every ``sep``; quotes are ordinary characters and nothing is trimmed. An empty field is an
    empty string, or null where a number is declared. One array column may take the fields that the other columns
    leave over. Lines with another number of fields, or with text where a number is declared, are left
    out; :func:`malformed_lines` returns them.
    """
    return _parsed_lines(spark, path, schema, sep).where("reason is null").select("row.*")


def malformed_lines(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    """(line, reason) of the lines that :func:`scan_delimited` leaves out: ``wrong_width`` or ``bad_number``."""
    return _parsed_lines(spark, path, schema, sep).where("reason is not null").select("line", "reason")


def parse_once(spark: SparkSession, path: str, schema: T.StructType, sep: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`scan_delimited` and of :func:`malformed_lines`, from a table at ``out`` to which the parsed text is written.

    Parsing costs far more than reading its result, so this suits text that is needed more than once.
    """
    good = F.col("reason").isNull()
    parsed = write_table(_parsed_lines(spark, path, schema, sep).select(
        F.when(good, F.col("row")).alias("row"), F.when(~good, F.col("line")).alias("line"), "reason"), out)
    return parsed.where(good).select("row.*"), parsed.where(~good).select("line", "reason")


def _filesystem(folder: str):
    """The file system of a path or URI, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(quote(folder, safe=":/@") if re.match("[a-z0-9]+:", folder) else folder)


def list_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """(path, n_bytes) of every file below ``folder``, with paths relative to it; contents aren't read.

    ``pattern`` keeps files at the depth of its parts, such as ``*/*.txt``; ``*`` and ``?`` match within one name.
    One task lists one folder at a time, level by level.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = _filesystem(folder)
        for batch in batches:
            for parent in batch["path"].to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{root}/{parent}"))
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{parent}{info.base_name}" for info in found], pa.string()),
                    pa.array([info.type == fs.FileType.Directory for info in found], pa.bool_()),
                    pa.array([info.size or 0 for info in found], pa.int64())], ["path", "is_folder", "n_bytes"])

    names, store = pattern.split("/") if pattern else [], run_folder(spark, "file-list")
    files, folders, level = [], spark.createDataFrame([("",)], "path string"), 0
    while True:
        found = folders.repartition(spark.sparkContext.defaultParallelism, "path").mapInArrow(
            listed, "path string, is_folder boolean, n_bytes long")
        if names:
            name = re.escape(names[level]).replace(r"\*", ".*").replace(r"\?", ".")
            found = found.where(F.substring_index("path", "/", -1).rlike(rf"(?s)^{name}\z"))
        found = write_table(found, f"{store}/{level}")
        level += 1
        if level >= len(names):
            files.append(found.where("not is_folder").select("path", "n_bytes"))
        folders = found.where("is_folder").select(F.concat("path", F.lit("/")).alias("path"))
        if level == len(names) or folders.isEmpty():
            return reduce(DataFrame.unionByName, files, spark.createDataFrame([], "path string, n_bytes long"))


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Add to :func:`list_files` rows of ``folder`` their ``content``; ``n_bytes`` is its size as read."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)

        def batch_of(rows: list[tuple[str, bytes]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([path for path, _ in rows], pa.string()), pa.array([len(data) for _, data in rows], pa.int64()),
                pa.array([data for _, data in rows], pa.binary())], ["path", "n_bytes", "content"])

        rows, held = [], 0
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(f"{root}/{path}") as stream:
                    rows.append((path, stream.read()))
                held += len(rows[-1][1])
                if held >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        yield batch_of(rows)

    total = files.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(files.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_BYTES))
    return files.select("path").repartition(n_tasks, "path").mapInArrow(contents, "path string, n_bytes long, content binary")


def file_text(content: Column) -> Column:
    """Contents as text; bytes that aren't UTF-8 become replacement characters, all else stays unchanged."""
    return F.make_valid_utf8(content.cast("string"))


def _split_pattern(pattern: str) -> tuple[str, str | None]:
    """The folder before the first part with a wildcard, and the rest."""
    parts = pattern.split("/")
    at = next((i for i, part in enumerate(parts) if re.search("[*?]", part)), len(parts))
    return "/".join(parts[:at]), "/".join(parts[at:]) or None


def scan_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """(path, text, n_bytes) per file that matches ``pattern``, or below it if it is a folder."""
    folder, rest = _split_pattern(pattern)
    files = read_files(list_files(spark, folder, rest), folder)
    return files.select(F.concat(F.lit(f"{folder}/"), "path").alias("path"), file_text(F.col("content")).alias("text"), "n_bytes")


def file_manifest(spark: SparkSession, pattern: str) -> DataFrame:
    """Paths of the files that match ``pattern``, without a leading ``file:``; contents aren't read."""
    folder, rest = _split_pattern(pattern)
    return list_files(spark, folder, rest).select(strip_scheme(F.concat(F.lit(f"{folder}/"), "path")).alias("path"))


def strip_scheme(path: Column, scheme: str = "file:") -> Column:
    """Remove every occurrence of ``scheme`` from a path, wherever it occurs."""
    return F.replace(path, F.lit(scheme), F.lit(""))


def scan_dictionary(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read ``name<sep>index`` lines as ``(genre, genre_idx)``, dropping blank lines."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), re.escape(sep), 2)
    return (lines.filter(F.length(F.trim(F.col("value"))) > 0)
            .select(parts.getItem(0).alias("genre"), F.get(parts, 1).try_cast("int").alias("genre_idx")))
