import math
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from tablelearn.plans import posts


def test_vectors_hold_the_tfidf_weights(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = posts.labeled_post_vectors(spark, folder).collect()
        corpus = {r["path"]: r for r in posts.corpus(spark, folder).collect()}
        index = {r["label"]: r["idx"] for r in posts.label_index(spark, folder).collect()}
        weights = defaultdict(dict)
        for r in posts.post_tfidf(spark, folder).collect():
            weights[r["path"]][r["term"]] = r["tfidf"]
        assert sorted(r["path"] for r in rows) == sorted(corpus)
        vectors = {}
        for r in rows:
            post, own = corpus[r["path"]], weights[r["path"]]
            assert (r["split"], r["label_idx"]) == (post["split"], index.get(post["label"]))
            assert r["positions"] == sorted(set(r["positions"])) and all(0 <= p < 1 << 18 for p in r["positions"])
            assert sum(r["weights"]) == pytest.approx(sum(own.values())) and len(r["weights"]) == len(r["positions"])
            n = sum(w != 0 for w in own.values())
            assert sum(w != 0 for w in r["weights"]) >= n - 10 - n * n / (1 << 18)
            assert vectors.setdefault(post["text"], (r["positions"], pytest.approx(r["weights"]))) == (r["positions"], r["weights"])


def _classified(values, labels, docs, width):
    """Plain version: values {doc: {feature: value}}, labels {doc: class}; the best class of each of ``docs``."""
    classes = sorted(set(labels.values()))
    sums, n = {c: defaultdict(float) for c in classes}, Counter(labels.values())
    for doc, c in labels.items():
        for feature, value in values.get(doc, {}).items():
            sums[c][feature] += value
    total = {c: sum(sums[c].values()) + width for c in classes}
    return {d: max(classes, key=lambda c: math.log((n[c] + 1) / (len(labels) + len(classes))) + sum(
        x * math.log((sums[c][j] + 1) / total[c]) for j, x in values.get(d, {}).items())) for d in docs}


def test_messages_get_the_class_of_the_formula(spark, sf001):
    corpus = posts.corpus(spark, sf001).collect()
    values = defaultdict(dict)
    for r in posts.post_tfidf(spark, sf001).collect():
        values[r["path"]][r["term"]] = r["tfidf"]
    labels = {r["path"]: r["label"] for r in corpus if r["split"] == "train"}
    test = {r["path"]: r["label"] for r in corpus if r["split"] == "test"}
    wanted = _classified(values, labels, test, 1 << 18)
    got = {r["path"]: r for r in posts.text_classify(spark, sf001).collect()}
    assert {p: r["label"] for p, r in got.items()} == test
    assert sum(got[p]["predicted"] != c for p, c in wanted.items()) <= 0.01 * len(test)
    measured = posts.text_classify_metrics(spark, sf001).first()
    assert (measured["n_test"], measured["n_correct"]) == (len(test), sum(r["predicted"] == r["label"] for r in got.values()))


def test_hashed_profiles_count_tokens_terms_and_positions(spark, sf001):
    tokens = {r["path"]: r["tokens"] for r in posts.tokenize_posts(spark, sf001).collect()}
    rows = posts.hashed_term_vectors(spark, sf001).collect()
    assert {r["path"]: (r["width"], r["n_tokens"], r["n_distinct_terms"]) for r in rows} == {p: (1 << 18, len(t), len(set(t))) for p, t in tokens.items()}
    assert all(r["n_distinct_terms"] - 10 - r["n_distinct_terms"] ** 2 / (1 << 18) <= r["n_nonzero"] <= r["n_distinct_terms"] for r in rows)


def test_word_vectors_and_synonyms(spark, sf01):
    seen = Counter(t for r in posts.tokenized(spark, sf01).where("split = 'train'").collect() for t in r["tokens"])
    vectors = {r["word"]: r["vector"] for r in posts.word2vec_vectors(spark, sf01).collect()}
    assert set(vectors) == {w for w, n in seen.items() if n >= 5} and {len(v) for v in vectors.values()} == {100}
    word = max(vectors)
    near = posts.word2vec_synonyms(spark, sf01, word, 5).collect()
    assert [r["rank"] for r in near] == [1, 2, 3, 4, 5] and word not in {r["word"] for r in near}
    assert [r["similarity"] for r in near] == sorted((r["similarity"] for r in near), reverse=True) and all(abs(r["similarity"]) <= 1 + 1e-6 for r in near)
    assert posts.word2vec_synonyms(spark, sf01, "no such word").collect() == []
