"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from tagbrew.llm import ranked_search
from tests.llm.conftest import ODD_TEXTS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(docs, queries, k):
    counted = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in queries:
        scored = []
        for doc, tf in counted:
            m = 75 + 25 * tf.total() * n // length
            total = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                for t in terms(text) if tf[t]
            )
            if total > 0 and doc is not None:
                scored.append((-total, doc))
        rows += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("group, short", [(8192, 16), (60, 2)])
def test_best_documents_equal_those_of_a_full_scan(spark, monkeypatch, group, short):
    monkeypatch.setattr(ranked_search, "GROUP", group)
    monkeypatch.setattr(ranked_search, "SHORT", short)
    monkeypatch.setattr(ranked_search, "QUERIES", 4)  # several blocks of queries
    rng = random.Random(7)
    vocabulary = [f"w{k}" for k in range(60)]
    docs = [(d, " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=rng.randint(1, 40)))) for d in range(400)]
    docs += [(400 + k, docs[k % 5][1]) for k in range(60)]  # ties
    docs += [(500 + k, t) for k, t in enumerate(ODD_TEXTS)] + [(None, "w1 w2 w3"), docs[0], docs[0]]
    queries = [(1, "w1 w2 w3 w50"), (2, "W1, w1. w59"), (3, docs[3][1]), (4, None), (5, "unheard of"), (6, "two 日本語 É é"), (7, "")]
    found = ranked_search.search(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string"),
        spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int"), k=15,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, 15)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
