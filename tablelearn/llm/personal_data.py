"""Find personal data by fixed formats and by contexts that are bootstrapped from them.

Mail addresses, IP addresses, card and phone numbers in fixed formats are the base and the seeds.
A pattern is the two words before an entity. Seeds and all other runs of tokens with digits form a
graph of patterns and instances, in which Spark alternately scores patterns by their trusted instances
against the harmless ones, and instances by the patterns they occur in. An instance is harmless as far as
its shape is at home after patterns that hardly ever stand before seeds; one of a shape that isn't
speaks neither for nor against a pattern, however many there are. Patterns that stand before trusted
instances far more often than chance mark the identifiers after them as personal data of an unlisted kind.

Everything is a column expression or a join; texts are read once and never shuffled. Spans are in
code points, ends exclusive. Null and empty texts have none. Rows that repeat id and text count
as one for the scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import run_folder, write_table

KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "learned"

# A match can only begin where a run of its characters begins or where the last match ended; saying
# so, and never giving back what was taken, keeps the search linear in texts with very long runs.
_BLANK = r"\x20\x09-\x0D"
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters without which no match is possible, tried first.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
_PART = rf"[^0-9{_BLANK}]*+[0-9][^{_BLANK}]*+"
#: Up to nine tokens with digits, parted by single spaces without punctuation, may be an identifier of an unlisted kind.
CANDIDATE = rf"(?<![^{_BLANK}]){_PART}(?:(?<![,;:.!?])\x20{_PART}){{0,8}}+"
#: With fewer digits, only instances of a shape that is rarely harmless are identifiers.
MANY_DIGITS = 5

ROUNDS = 3
#: Least share of trusted instances of a pattern among these and the harmless ones, least number of them, and least odds against chance.
MIN_SHARE, MIN_INSTANCES, MIN_ODDS = 0.9, 10, 20.0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(F.filter(each, lambda x: x.isNotNull()), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"))
    if kind == "card":
        return F.when(n.between(12, 19), _luhn(_digits(value))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Start, end and value of every match of ``pattern``, from the pieces between the matches."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    found = F.filter(pairs, lambda p: p["value"].isNotNull())
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])


def _format_spans(text: Column, kind: str) -> Column:
    spans = F.transform(F.filter(_matches(text, FORMATS[kind]), lambda s: _valid(kind, s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"), s["value"].alias("value")))
    possible = text.contains(_SIGNS[kind]) if kind in _SIGNS else text.rlike("[0-9]")
    return F.when(possible, spans).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>"))


def _context(text: Column, start: Column) -> Column:
    """The two words before a position, in lower case; empty where there is only one."""
    before = F.substring(text, F.greatest(start - 79, F.lit(1)), F.least(start, F.lit(80)))
    return F.lower(F.regexp_extract(before, rf"([^{_BLANK}]+[{_BLANK}]+[^{_BLANK}]+)[{_BLANK}]*$", 1))


def _scan(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, a hash of the text, the base spans, and pattern and place of seeds and candidates."""
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(*[_format_spans(F.col("text"), k) for k in KINDS]))
    rows = docs.select("doc_id", text.alias("text")).withColumn("base", base)
    other = F.when(F.col("text").rlike("[0-9]"), F.filter(_matches(F.col("text"), CANDIDATE), lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))))
    rows = rows.withColumn("other", other)

    def places(spans: Column, seed: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(_context(F.col("text"), s["start"]).alias("pattern"), s["value"].alias("value"),
                                                     s["start"].alias("start"), s["end"].alias("end"), F.lit(seed).alias("seed")))

    nothing = F.array().cast("array<struct<pattern:string,value:string,start:int,end:int,seed:boolean>>")
    found = F.concat(places(F.col("base"), True), F.coalesce(places(F.col("other"), False), nothing))
    return rows.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.transform("base", lambda s: F.struct(s["start"], s["rank"], s["end"])).alias("base"), found.alias("places"))


def _shape(value: Column) -> Column:
    """Digits as 0, letters as a or A, all else as it is."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(value, "123456789" + lower + lower.upper(), "0" * 9 + "a" * 26 + "A" * 26)


def trusted_instances(places: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, value) of the instances without a fixed format that are personal data, from a table (pattern, value, seed)."""
    folder = run_folder(places.sparkSession, "pattern-graph")
    edges = places.where("pattern <> ''").groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    edges = write_table(edges.withColumn("shape", F.xxhash64(_shape(F.col("value")))), f"{folder}/edges")
    share = edges.agg(F.avg("seed").alias("x")).first()["x"] or 0.0
    chance = min(max(share, 0.001), 0.999)
    unlike = edges.groupBy("pattern").agg((F.avg("seed") < chance / 2).cast("double").alias("unlike"))
    shapes = edges.where("seed = 0").join(unlike, "pattern").groupBy("shape").agg(F.avg("unlike").alias("harmless"))
    edges = edges.join(shapes, "shape", "left").select("pattern", "value", "seed", F.coalesce("harmless", F.lit(0.0)).alias("harmless"))
    edges = write_table(edges, f"{folder}/weighed")
    possible = edges.where((F.col("seed") == 0) & ((F.length(_digits(F.col("value"))) >= MANY_DIGITS) | (F.col("harmless") < 0.5)))
    scored = edges.withColumn("score", F.col("seed"))
    good = None
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.sum("score").alias("hits"), F.sum((1 - F.col("score")) * F.col("harmless")).alias("misses"))
        patterns = patterns.where(F.col("hits") >= MIN_INSTANCES).withColumn("share", F.col("hits") / (F.col("hits") + F.col("misses")))
        odds = (F.col("hits") + 0.5) / (F.col("misses") + 0.5) / (chance / (1 - chance))
        good = patterns.where((F.col("share") >= MIN_SHARE) & (odds >= MIN_ODDS)).select("pattern", "share")
        values = possible.join(good, "pattern").groupBy("value").agg(F.max("share").alias("belief"))
        scored = edges.join(values, "value", "left").withColumn("score", F.greatest("seed", F.coalesce("belief", F.lit(0.0))))
    return possible.join(good, "pattern").select("pattern", "value")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``found``, the kind, start and end of all spans by start, then kind."""
    rows = write_table(_scan(docs), run_folder(docs.sparkSession, "personal-data"))
    places = rows.select("doc_id", "text_hash", F.explode("places").alias("p")).select("doc_id", "text_hash", "p.*")
    learned = places.where("not seed").join(trusted_instances(places), ["pattern", "value"]).groupBy(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set(
            F.struct("start", F.lit(len(KINDS)).alias("rank"), "end")).alias("more"))
    both = rows.join(learned, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    spans = F.array_sort(F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more")))
    names = F.array(*[F.lit(k) for k in (*KINDS, LEARNED_KIND)])
    return both.select("doc_id", F.transform(spans, lambda s: F.struct(
        F.element_at(names, s["rank"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("found"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the fixed formats, a digest of their spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("found", lambda s: s["kind"] != LEARNED_KIND)
    return found.select("doc_id", *map(_count, KINDS), F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("found")).alias("spans"))
