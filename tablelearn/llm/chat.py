"""Format trees of replies as conversations for training, one for each of a tree's best branches.

A branch is the path from a tree's first message to one that nobody answered. Ancestors are found by
self-joins that double their reach each time, so a branch of 1,000 messages takes ten joins, and only
ids travel until the branches are chosen. Branches are ranked by the mean score of their messages (null
counts as 0), then by length, then by the id of their last message.

Every turn stands between control strings. Control strings inside a text or role get a backslash after
their first character, and those that have backslashes there one more, so reading undoes it exactly.

Odd rows: null roles and texts count as empty. A message whose parent is null or unknown begins a tree of
its own. Rows with the same tree and message id are one message, the first by parent, role and text;
messages without an id are told apart by their content. Messages that answer each other in a circle have no
beginning, hence no branch. Null is a tree like any other, and an empty table has no conversations.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.session import run_folder, write_table

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that tokenizers of common chat models read as commands rather than text.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Only what this role says is learned.
LEARNED = "assistant"

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_CONTROL, _ESCAPED = re.compile(rf"([<\[])(\\*)(?={_TAILS})"), re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")


def escape(text: str) -> str:
    """``text`` without any control string."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1\2", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation of (role, text) turns, and where its learned texts begin and end, in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role.replace('\\', r'\\').replace('\n', r'\n'))}\n"
        body = escape(text)
        if role == LEARNED:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(conversation: str) -> list[tuple[str, str]]:
    """The (role, text) turns from which :func:`write_turns` made ``conversation``."""
    turns = []
    for part in conversation.split(END)[:-1]:
        role, _, text = part.removeprefix(START).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


_SPAN = T.StructType().add("start", T.LongType()).add("end", T.LongType())
_TURN = T.StructType().add("role", T.StringType()).add("text", T.StringType())


@F.arrow_udf(returnType=T.StructType().add("text", T.StringType()).add("learned", T.ArrayType(_SPAN)))
def _written(column: pa.Array) -> pa.Array:
    made = [write_turns([(turn["role"], turn["text"]) for turn in turns.as_py()]) for turns in column]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays(
        [pa.array([text for text, _ in made], pa.string()),
         pa.array([[{"start": a, "end": b} for a, b in learned] for _, learned in made], spans)], ["text", "learned"])


@F.arrow_udf(returnType=T.StructType().add("turns", T.ArrayType(_TURN)).add("learned", T.StringType()))
def _read(texts: pa.Array, spans: pa.Array) -> pa.Array:
    turns, learned = [], []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        turns.append([{"role": role, "text": said} for role, said in read_turns(text)])
        learned.append("".join(unescape(text[span["start"]:span["end"]]) for span in own))
    return pa.StructArray.from_arrays(
        [pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
         pa.array(learned, pa.string())], ["turns", "learned"])


def _numbered(messages: DataFrame) -> DataFrame:
    """Each message once, as (node, tree_id, message_id, parent_id, score, role, text)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)) if "score" in messages.columns else F.lit(0.0)
    rows = messages.select("tree_id", "message_id", F.struct("parent_id", role, text, score.alias("score")).alias("row"))
    nameless = F.when(F.col("message_id").isNull(), F.xxhash64("row"))
    return (rows.groupBy("tree_id", "message_id", nameless.alias("_nameless")).agg(F.min("row").alias("row"))
            .select(F.monotonically_increasing_id().alias("node"), "tree_id", "message_id", "row.*"))


def _ancestors(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Tables (node, up) of the ancestor 1, 2, 4, ... steps up, and (node, score, length) of all paths to a first message."""
    parents = nodes.where("message_id is not null").select(
        F.col("tree_id").alias("_tree"), F.col("message_id").alias("parent_id"), F.col("node").alias("up"))
    same_tree = F.col("tree_id").eqNullSafe(F.col("_tree")) & (nodes["parent_id"] == parents["parent_id"])
    reach = nodes.join(parents, same_tree, "left").select("node", "up", "score", F.lit(1).cast("long").alias("length"))
    steps, waiting = [], None
    while True:
        reach = write_table(reach, f"{folder}/reach{len(steps)}")
        left = reach.where("up is not null").count()
        # Of the paths that go on, at least one ends within the next reach, unless only circles are left.
        if left in (0, waiting):
            return steps, reach.where("up is null").drop("up")
        steps.append(reach.where("up is not null").select("node", "up"))
        waiting = left
        above = reach.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("score").alias("_score"), F.col("length").alias("_length"))
        # Paths that have reached their first message stay as they are.
        further = reach.where("up is not null").join(above, "up").select(
            "node", F.col("_up").alias("up"), (F.col("score") + F.col("_score")).alias("score"), (F.col("length") + F.col("_length")).alias("length"))
        reach = further.unionByName(reach.where("up is null"))


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best branches of each tree in ``messages`` (tree_id, message_id, parent_id, role, text, perhaps score).

    Returns tree_id, rank (1 is the best), score, n_turns, text (the conversation) and learned (the spans of
    code points that a model should learn).
    """
    folder = run_folder(messages.sparkSession, "reply-trees")
    nodes = write_table(_numbered(messages), f"{folder}/messages")
    steps, ends = _ancestors(nodes, folder)
    if steps:
        ends = ends.join(steps[0].select(F.col("up").alias("node")), "node", "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("length"), "message_id", "node")
    ends = ends.withColumn("score", F.col("score") / F.col("length")).join(nodes.select("node", "tree_id", "message_id"), "node")
    ends = ends.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)

    # Each ancestor is a sum of different powers of two steps away, so every message of a path is met once.
    paths = ends.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("back"))
    for k in reversed(range(len(steps))):
        higher = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("node"), (F.col("back") + 2 ** k).alias("back")))
        met = F.array_compact(F.array(F.struct("node", "back"), higher))
        paths = paths.join(steps[k], "node", "left").select("leaf", F.explode(met).alias("m")).select("leaf", "m.*")
    turns = paths.join(nodes.select("node", "role", "text"), "node").groupBy("leaf").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("place"), "role", "text"))).alias("turns"))
    return turns.join(ends.withColumnRenamed("node", "leaf"), "leaf").select(
        "tree_id", "rank", "score", F.size("turns").cast("long").alias("n_turns"), _written("turns").alias("c")).select(
        "tree_id", "rank", "score", "n_turns", "c.*")


def turns_as_replies(conversations: DataFrame) -> DataFrame:
    """Messages for :func:`format_trees` from rows (conv_id, turn, role, text), each answering the one before it.

    Rows of the same turn are ordered by role and text; null turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"), "role", "text")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add to the result of :func:`format_trees` its ``turns`` and the text a model learns, ``learned_text``, as read from ``text``."""
    read = formatted.withColumn("_read", _read("text", "learned"))
    return read.select(*formatted.columns, F.col("_read.turns").alias("turns"), F.col("_read.learned").alias("learned_text"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation (conv_id, turn, role, text) and describe what can be read back from the result."""
    read = read_conversations(format_trees(turns_as_replies(conversations)))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))
