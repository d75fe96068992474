import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.sources.files import (
    file_manifest, file_text, list_files, malformed_lines, parse_once, read_files, scan_delimited, scan_dictionary, scan_whole_files)


def test_delimited_keeps_quotes_and_empty_strings(spark):
    d = tempfile.mkdtemp()
    with open(f"{d}/u.user", "w") as f:  # made-up member lines for the test
        f.write('1|24|M|"tech"|85711\n2|53|F||94043\n')
    schema = T.StructType([T.StructField(n, t) for n, t in [("user_id", T.IntegerType()), ("age", T.IntegerType()),
                                                            ("gender", T.StringType()), ("occupation", T.StringType()),
                                                            ("zip_code", T.StringType())]])
    got = [tuple(r) for r in scan_delimited(spark, f"{d}/u.user", schema, "|").orderBy("user_id").collect()]
    assert got == [(1, 24, "M", '"tech"', "85711"), (2, 53, "F", "", "94043")]


def test_whole_files_round_trip(spark):
    d = tempfile.mkdtemp()
    # made-up message files for the test
    texts = {"train/sport/1": "From: a\r\nLine two\n", "test/sport/2": "", "train/news/3": "x  y\tz", "test/café a+b%20/4": "",
             "test/café a+b%20/5": "é"}
    for p, t in texts.items():
        os.makedirs(os.path.dirname(f"{d}/{p}"), exist_ok=True)
        with open(f"{d}/{p}", "w", newline="") as f:
            f.write(t)
    got = {r["path"].split(d)[-1].lstrip("/"): r["text"] for r in scan_whole_files(spark, f"{d}/*/*/*").collect()}
    assert got == texts
    listed = sorted(r["path"] for r in file_manifest(spark, f"{d}/*/*/*").collect())
    assert listed == sorted(f"{d}/{p}" for p in texts)


def test_dictionary_drops_blank_lines(spark):
    d = tempfile.mkdtemp()
    with open(f"{d}/u.genre", "w") as f:
        f.write("unknown|0\nAction|1\n\n   \n")
    assert sorted(tuple(r) for r in scan_dictionary(spark, f"{d}/u.genre").collect()) == [("Action", 1), ("unknown", 0)]


def test_malformed_lines_leave_other_rows_alone(spark):
    d = tempfile.mkdtemp()
    with open(f"{d}/films", "w") as f:  # made-up film lines for the test
        f.write("1|A|0|1|\n2|B\n\n3|C|x\nx|D|1\n|E|1\n4|" + "F" * 99999 + "|1|0|1|2.5\n99999999999999999999|G\n5|H|1|9999999999\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType()), T.StructField("flags", T.ArrayType(T.IntegerType()))])
    assert {tuple(r) for r in scan_delimited(spark, f"{d}/films", schema, "|").withColumn("flags", F.concat_ws(",", "flags")).collect()} == {
        (1, "A", "0,1"), (2, "B", ""), (None, "E", "1")}
    bad = {(r["line"][:3], r["reason"]) for r in malformed_lines(spark, f"{d}/films", schema, "|").collect()}
    assert bad == {("", "wrong_width"), ("3|C", "bad_number"), ("x|D", "bad_number"), ("4|F", "bad_number"), ("999", "bad_number"), ("5|H", "bad_number")}


def test_text_needed_twice_is_parsed_once(spark):
    d = tempfile.mkdtemp()
    with open(f"{d}/films", "w") as f:  # made-up film lines for the test
        f.write("1|A|0|1|\n2|B\n\n3|C|x\n|E|1\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType()), T.StructField("flags", T.ArrayType(T.IntegerType()))])
    good, bad = parse_once(spark, f"{d}/films", schema, "|", f"{d}/parsed")
    assert sorted(good.collect(), key=str) == sorted(scan_delimited(spark, f"{d}/films", schema, "|").collect(), key=str)
    assert sorted(bad.collect()) == sorted(malformed_lines(spark, f"{d}/films", schema, "|").collect()) and bad.count() == 2
    assert all("/parsed/" in path for table in (good, bad) for path in table.inputFiles())


def test_fields_after_a_list_count_from_the_end(spark):
    d = tempfile.mkdtemp()
    with open(f"{d}/pages", "w") as f:
        f.write("u\t1.5\t\t-2e3\tyes\nu\tno\n")
    schema = T.StructType([T.StructField("url", T.StringType()), T.StructField("x", T.ArrayType(T.DoubleType())), T.StructField("label", T.StringType())])
    assert sorted(tuple(r) for r in scan_delimited(spark, f"{d}/pages", schema, "\t").collect()) == [("u", [], "no"), ("u", [1.5, None, -2000.0], "yes")]


def test_every_file_is_listed_and_read(spark):
    d = tempfile.mkdtemp(prefix="files é%20 ")
    # made-up files for the test: hidden, empty, accented, not UTF-8, at any depth
    files = {"top": b"1", ".hidden": b"22", "_under/_score": b"", "a/.b/c/d": b"x\r\n", "a/caf\u00e9 %41+": "\u00e9".encode(), "a/raw": b"\xff!"}
    for path, data in files.items():
        os.makedirs(os.path.dirname(f"{d}/{path}"), exist_ok=True)
        with open(f"{d}/{path}", "wb") as f:
            f.write(data)
    os.makedirs(f"{d}/empty/folder")
    for folder in (d, f"file:{d}", f"file://{d}"):
        listed = list_files(spark, folder)
        assert {r["path"]: r["n_bytes"] for r in listed.collect()} == {p: len(x) for p, x in files.items()}
    read = read_files(listed, d).withColumn("text", file_text(F.col("content"))).collect()
    assert {r["path"]: bytes(r["content"]) for r in read} == files and all(r["n_bytes"] == len(r["content"]) for r in read)
    assert {r["path"]: r["text"] for r in read} == {p: x.decode(errors="replace") for p, x in files.items()}
    assert {r["path"] for r in list_files(spark, d, "a/*").collect()} == {"a/caf\u00e9 %41+", "a/raw"}
    assert list_files(spark, f"{d}/empty").collect() == [] == read_files(list_files(spark, f"{d}/empty"), d).collect()
