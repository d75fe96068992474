import re

from tablelearn.llm import personal_data as P

# All addresses and numbers here are made up for the test.
TEXTS = [None, "", "é a.b@c.de_x@y.zz @ a@b aa@b..c", "1.2.3.4 256.1.1.1 9.1.2.3.4.5.6.7 007.1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
         "+1 (927) 555-7911 +12 +1 (55) 5. +49 30 1234567 x", "5 " * 20_000, "a" * 60_000 + "@", "1" * 30_000, "+1" + " " * 20_000 + "2",
         "no data", "日本 4111111111111111 日本 me@mail.example.com", "4111 1111 1111 1111" * 2, "a@b.c" * 3000]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    out = []
    for kind, pattern in enumerate(plain):
        if kind == 0 and len(set(text or "")) < 3:
            continue  # the plain pattern takes minutes on one long run
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split(".")) or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 9 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return ",".join(f"{P.KINDS[k]}:{s}:{e}" for s, k, e in sorted(out))


def test_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, base string")
    rows = P.find_personal_data(docs).select("doc_id", P.joined_spans("found").alias("joined")).collect()
    assert {r["doc_id"]: r["joined"] for r in rows} == {i: brute(t) for i, t in enumerate(TEXTS)}


def test_contexts_of_seeds_find_unlisted_identifiers(spark):
    rows = [(i, f"w{i} my phone +1 (927) 555-{7000 + i} end") for i in range(40)]
    rows += [(100 + i, f"w{i} order number {900000 + i} end") for i in range(400)]
    rows += [(600, "w my phone 0927-555-1234 end"), (600, "w my phone 0927-555-1234 end"), (None, "w my phone 0927-555-9999"), (601, "order number 123456")]
    out = P.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    learned = [r["doc_id"] for r in out if any(s["kind"] == "learned" for s in r["found"])]
    assert len(out) == len(rows) and sorted(learned, key=str) == [600, 600, None]


def test_many_unlisted_identifiers_of_any_form_are_found(spark):
    # All numbers are made up for the test.
    rows = [(i, f"w{i} my phone +1 (927) 555-{7000 + i} end") for i in range(100)]
    rows += [(1000 + i, f"w{i} my phone 0927-555-{1000 + i} end") for i in range(60)]
    rows += [(2000 + i, f"w{i} my phone 0927 555 {1000 + i} end") for i in range(60)]
    rows += [(3000 + i, f"w{i} my phone x-{10 + i} end") for i in range(20)]
    rows += [(4000 + i, f"w{i} order number {900000 + i} end") for i in range(400)]
    rows += [(5000 + i, f"w{i} waited for {i} days") for i in range(90)] + [(6000, "w my phone 7 days")]
    out = P.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    learned = {r["doc_id"]: texts[r["doc_id"]][s["start"]:s["end"]] for r in out for s in r["found"] if s["kind"] == "learned"}
    assert learned == {i: t.split("phone ")[1].removesuffix(" end") for i, t in rows if 1000 <= i < 4000}


def test_tables_match_plain_patterns(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = P.document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert ",".join(s for s in r["spans"].split(",") if not s.startswith("learned")) == brute(texts[r["doc_id"]])
