from pyspark.sql import functions as F

from tablelearn.functions.columns import (
    clamp_negative,
    extract_year,
    fill_missing,
    flags_to_names,
    hash_fraction,
    path_part,
    strip_quotes,
    timestamp_from_unix,
)


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_extract_year(spark):
    df = one_col(spark, ["01-Jan-1995", "", "unknown", "95", "1995", None, "12-Mar-19x5"])
    got = [r[0] for r in df.select(extract_year(F.col("v"))).collect()]
    assert got == [1995, 1900, 1900, 95, 1995, 1900, 1900]


def test_strip_and_fill(spark):
    df = one_col(spark, ['"?"', '"-1.5"', '"abc"', '"1e999"', '"2"', 'a"b"c'])
    got = [r[0] for r in df.select(fill_missing(strip_quotes(F.col("v")))).collect()]
    assert got == [0.0, -1.5, None, None, 2.0, None]
    assert [r[0] for r in df.select(strip_quotes(F.col("v"))).collect()][-1] == "abc"


def test_clamp_negative(spark):
    df = one_col(spark, ["?", "-1.5", "2"])
    got = [r[0] for r in df.select(clamp_negative(fill_missing(F.col("v")))).collect()]
    assert got == [0.0, 0.0, 2.0]


def test_flags_to_names(spark):
    df = spark.createDataFrame([([0, 1, 1],), ([0, 0, 0],), ([1, 0, 0, 1],)], "f array<int>")
    got = [r[0] for r in df.select(flags_to_names(F.col("f"), ["a", "b", "c"])).collect()]
    assert got == [["b", "c"], [], ["a"]]
    gap = [r[0] for r in df.select(flags_to_names(F.col("f"), ["a", None, "c"])).collect()]
    assert gap == [["c"], [], ["a"]]


def test_path_part(spark):
    df = one_col(spark, ["file:/corpus/sport/17", "17", "file:/data/posts/train/rec.cycling/17"])
    got = df.select(path_part(F.col("v"), 2), path_part(F.col("v"), 3)).collect()
    assert [tuple(r) for r in got] == [("sport", "corpus"), (None, None), ("rec.cycling", "train")]


def test_hash_fraction_matches_md5_rule(spark):
    import hashlib

    df = spark.range(50)
    got = {r["id"]: r["h"] for r in df.select("id", hash_fraction(42, F.col("id")).alias("h")).collect()}
    for i, h in got.items():
        want = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32
        assert abs(h - want) < 1e-15


def test_timestamp_is_utc_without_zone(spark):
    import datetime

    df = spark.createDataFrame([(1451606400,), (0,)], "u long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(timestamp_from_unix(F.col("u"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime.datetime(2016, 1, 1), datetime.datetime(1970, 1, 1)]


def test_a_final_line_feed_is_no_part_of_a_number(spark):
    got = spark.createDataFrame([("1.5\n", "199\n")], "number string, date string").select(
        fill_missing(F.col("number")), extract_year(F.col("date"))).first()
    assert tuple(got) == (None, 1900)
