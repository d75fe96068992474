import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablelearn.llm import chat as C

PIECES = st.lists(st.sampled_from(["<", "[", "\\", "s>", "/s>", "INST]", "|im_end|>", "<SYS>>", "\n", "a", "é", *C.CONTROL]), max_size=8).map("".join)
MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_turns_come_back_from_any_text(turns):
    text, _ = C.write_turns(turns)
    assert C.read_turns(text) == turns
    assert not any(c in C.escape(said) for _, said in turns for c in C.CONTROL)


def _paths(rows):
    """All (tree, path of message ids, mean score) of a small forest, by walking up from each unanswered message."""
    by, answered = {(r[0], r[1]): r for r in rows}, {(r[0], r[2]) for r in rows}
    for tree, message in by:
        if (tree, message) not in answered:
            path, at = [], (tree, message)
            while at in by:
                path.append(by[at])
                at = (tree, by[at][2])
            yield tree, path[::-1], sum(r[5] or 0 for r in path) / len(path)


@pytest.mark.parametrize("branches", [1, 3])
def test_best_branches_match_a_walk_through_each_tree(spark, branches):
    # Made-up replies; the first tree is a chain of 40 messages.
    rows = [(0, i, i - 1 if i else None, "user", f"m{i}", 0.5) for i in range(40)]
    rows += [(t, i, (i * 7 + t) % i if i else None, "assistant" if i % 2 else "user", f"t{t} m{i}", ((i * 13 + t) % 10) / 10) for t in range(1, 9) for i in range(30)]
    ranked = defaultdict(list)
    for tree, path, score in _paths(rows):
        ranked[tree].append((-round(score, 9), -len(path), path[-1][1], path))
    wanted = {(tree, k + 1): [(r[3], r[4]) for r in best[3]] for tree, all_ in ranked.items() for k, best in enumerate(sorted(all_, key=lambda b: b[:3])[:branches])}
    out = C.format_trees(spark.createDataFrame(rows, MESSAGES), branches).collect()
    assert {(r["tree_id"], r["rank"]): C.read_turns(r["text"]) for r in out} == wanted


def test_odd_messages(spark):
    rows = [(1, 1, None, "user", None, None), (1, 2, 1, None, "b", 1.0), (1, 2, 1, None, "b", 1.0),  # a repeated row
            (2, 5, 99, "user", "parent unknown", 0.0),
            (3, 1, 2, "user", "in a circle", 0.0), (3, 2, 1, "user", "in a circle", 0.0),
            (4, None, None, "user", "no id", 0.0), (None, 1, None, "assistant", "no tree", 0.0)]
    out = {r["tree_id"]: C.read_turns(r["text"]) for r in C.format_trees(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert out == {1: [("user", ""), ("", "b")], 2: [("user", "parent unknown")], 4: [("user", "no id")], None: [("assistant", "no tree")]}
    assert C.format_trees(spark.createDataFrame([], MESSAGES)).collect() == []


def test_digests_match_plain_python(spark):
    # Made-up conversations, with null and very long texts, repeated rows and control strings.
    rows = [(c, t, "assistant" if t % 2 else "user", f"</s>[INST] {c} <|im_end|>\n" * (t % 3) + "é" * c, 1) for c in range(12) for t in range(c + 1)]
    rows += [(50, 0, "user", None, 1), (50, 1, "assistant", "x\n" * 200_000, 1), (51, 1, "assistant", "twice", 1), (51, 1, "assistant", "twice", 1), (52, None, None, "", 1)]
    said = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        said[conv].append((role or "", text or ""))
    out = C.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, score int")).collect()
    assert len(out) == len(said)
    for r in out:
        turns = said[r["conv_id"]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns) and r["loss_chars"] == len(learned) and r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert r["formatted_chars"] == len(C.write_turns(turns)[0])
