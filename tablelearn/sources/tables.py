"""Declared schemas of the raw tables the jobs read, and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so the column types are fixed by this
module rather than inferred, and only the columns a job selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(("user_id", _L), ("age", _I), ("gender", _S), ("occupation", _S), ("zip_code", _S)),
    "films": _schema(
        ("item_id", _L), ("title", _S), ("release_date", _S), ("video_release_date", _S), ("url", _S),
        ("genre_flags", T.ArrayType(_I)),
    ),
    "genres": _schema(("genre", _S), ("genre_idx", _I)),
    "ratings": _schema(("user_id", _L), ("item_id", _L), ("rating", _I), ("rated_unix", _L)),
    "labeled_pages": _schema(
        ("urlid", _L), ("url", _S), ("boilerplate", _S), ("category", _S), ("features", T.ArrayType(_S)),
        ("label", _S),
    ),
    "hourly_demand": _schema(
        ("instant", _L), ("station_id", _L), ("dteday", _S), ("season", _I), ("yr", _I), ("mnth", _I), ("hr", _I),
        ("holiday", _I), ("weekday", _I), ("workingday", _I), ("weathersit", _I), ("temp", _D), ("atemp", _D),
        ("hum", _D), ("windspeed", _D), ("casual", _I), ("registered", _I), ("cnt", _I),
    ),
    "news_posts": _schema(("path", _S), ("text", _S)),
    "face_files": _schema(
        ("path", _S), ("modification_time", T.TimestampNTZType()), ("length", _L), ("content", T.BinaryType()),
    ),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
