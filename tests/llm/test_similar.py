"""The near-duplicate join against all pairs compared by brute force."""

import re
import time
from itertools import combinations

import pytest

from tagbrew.llm import similar
from tagbrew.llm.common import read

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def expected(texts, percent=75):
    sets = {}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {d: d for d in sets}

    def find(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((find(a), find(b)))
            parent[y] = x
    return sorted((d, len(s), find(d)) for d, s in sets.items())


def found(docs):
    return sorted(tuple(r) for r in similar.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect())


def test_documents(spark, small):
    docs = read(spark, small, "documents", "doc_id", "text")
    assert found(docs) == expected(docs.collect())


@pytest.mark.parametrize("cell", [similar.CELL, 60])
def test_chains_short_texts_and_large_groups(spark, monkeypatch, cell):
    """With small cells, groups are split and links across their parts must still be found."""
    monkeypatch.setattr(similar, "CELL", cell)
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n", "a b", "A  b", "a b c", "a b c d e", "A b C d E", "a b c d e f"]
    texts += [" ".join(base[:k] + [f"x{k}"] + base[k + 1:]) for k in range(0, 60, 3)]          # near copies
    texts += [" ".join(f"c{i}" for i in range(k, k + 50)) for k in range(0, 60, 5)]              # a chain
    texts += [" ".join(base[:30] + [f"u{k}_{i}" for i in range(40)]) for k in range(12)]         # a shared passage
    texts += [" ".join(base)] * 5
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(docs) == expected(rows)


def test_a_line_in_thousands_of_unlike_texts_costs_little(spark):
    """Pairs of near copies, of which all share one line: comparing all texts with that line takes minutes."""
    line = "all rights reserved by us"
    rows = [(2 * k + c, " ".join([line, *(f"w{k}_{i}" for i in range(14)), f"end{c}"])) for k in range(6000) for c in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    start = time.monotonic()
    assert found(docs) == [(d, 16, d - d % 2) for d, _ in rows]
    assert time.monotonic() - start < 90


def test_odd_rows(spark, odd_docs):
    assert len(found(odd_docs)) == odd_docs.count()
    assert found(odd_docs.limit(0)) == []
    rows = similar.near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b")], "doc_id long, text string")).collect()
    assert sorted((r.component_id) for r in rows) == [3, 3]
