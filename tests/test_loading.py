import os
import tempfile

from tablelearn.plans import loading


def test_ratings_from_files_joins_what_is_readable(spark):
    d, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    lines = {  # made-up lines for the test
        "ratings": ["1\t10\t4\t0", "1\t10\t4\t0", "1\t11\t5\t60", "2\t10\t\t0", "2\t10\t9\t0", "abc", "3\tx\t1\t0", "3\t12\t1\t5"],
        "films": ["10|Été (1999)|01-Jan-1999||u|0|1|1", "11||||", "11|Later line||||", "broken", "x|Bad id||||1"],
        "genres": ["Drama|0", "Comedy|1", "|", "", "Nameless|", "|2"],
        "members": ["1|30|F|writer|01234", "3||||", "4|x|M|typo|1"],
    }
    for name, rows in lines.items():
        with open(f"{d}/{name}", "w") as f:
            f.write("\n".join(rows) + "\n")
    got = loading.ratings_from_files(spark, *[f"{d}/{n}" for n in ("ratings", "films", "genres", "members")], out_dir=out)
    rows = sorted((r["user_id"], r["item_id"], r["rating"], r["title"], r["release_year"], r["genres"], r["occupation"]) for r in got.collect())
    assert rows == [(1, 10, 4.0, "Été (1999)", 1999, ["Comedy"], "writer"), (1, 11, 5.0, "", 1900, [], "writer"), (3, 12, 1.0, "NA", None, None, "")]
    bad = {(r["file"], r["line"], r["reason"]) for r in spark.read.parquet(f"{out}/malformed_lines").collect()}
    assert bad == {("ratings", "abc", "wrong_width"), ("ratings", "3\tx\t1\t0", "bad_number"), ("films", "broken", "wrong_width"),
                   ("films", "x|Bad id||||1", "bad_number"), ("members", "4|x|M|typo|1", "bad_number")}
    assert sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantined_ratings").collect()) == ["null_rating", "rating_out_of_range"]


def test_corpus_keeps_every_file_as_it_is(spark):
    d = tempfile.mkdtemp()
    files = {"train/a.b/1": "From: x\r\n\r\n  Body \n", "test/a.b/_2": "", "test/é é/.3%20": "same", "test/é é/4": "same"}  # made-up messages
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{d}/{path}"), exist_ok=True)
        with open(f"{d}/{path}", "w", newline="") as f:
            f.write(text)
    rows = loading.post_corpus_from_files(spark, d).collect()
    assert sorted(tuple(r) for r in rows) == sorted((p, *p.split("/")[:2], t, len(t.encode())) for p, t in files.items())
