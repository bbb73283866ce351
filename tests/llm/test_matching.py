"""Language-model scores against a dictionary version of the same model."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagbrew.llm import matching
from tests.llm.conftest import ODD_TEXTS


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def symbols(text):
    return [*" ".join(words_of(text)).encode(), matching.END]


class PlainModel:
    """Follows the definition symbol by symbol: longest context first, escapes, exclusion."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            stream = [matching.END] * matching.ORDER + symbols(text)
            for i in range(matching.ORDER, len(stream)):
                for k in range(matching.ORDER + 1):
                    self.after[tuple(stream[i - k:i])][stream[i]] += 1

    def score(self, text):
        stream, total = [matching.END] * matching.ORDER + symbols(text), 0.0
        for i in range(matching.ORDER, len(stream)):
            excluded, found = set(), False
            for k in range(matching.ORDER, -1, -1):
                counts = {s: n for s, n in self.after.get(tuple(stream[i - k:i]), {}).items() if s not in excluded}
                if not counts:
                    continue
                whole = sum(counts.values()) + len(counts)
                if found := stream[i] in counts:
                    total += math.log10(counts[stream[i]] / whole)
                    break
                total += math.log10(len(counts) / whole)
                excluded |= set(counts)
            if not found:
                total -= math.log10(256 - len(excluded))
        return total


def test_scores_equal_the_plain_model_on_odd_texts(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK", 4000)  # several blocks
    rows = odd_docs.select("doc_id", "text").collect()
    learning = [r.text for r in rows if r.doc_id % 3]
    model, counts = PlainModel(learning), Counter(w for t in learning for w in [*words_of(t), None])
    n, v = sum(counts.values()), len(counts)
    found = matching.score(odd_docs, F.col("doc_id") % 3 != 0).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in rows)
    texts = dict(rows)
    for row in found:
        tokens = [*words_of(texts[row.doc_id]), None]
        assert row.n_tokens == len(tokens) and row.train_tokens == n
        assert row.n_known == sum(counts[t] > 0 for t in tokens)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert row.score == pytest.approx(model.score(texts[row.doc_id]))
        assert row.learnt == (row.doc_id % 3 != 0)


def test_no_learning_texts_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in matching.score(docs, F.lit(None).cast("boolean")).collect()}
    assert found[1].score == pytest.approx(-3 * math.log10(256)) and found[2].score == pytest.approx(-math.log10(256))
    assert (found[1].n_known, found[1].train_tokens, found[1].base_score) == (0, 0, 0)
    assert matching.score(docs.limit(0), F.lit(True)).count() == 0


def test_documents_kept_out_score_better_than_their_words_spelt_backwards(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("text IS NOT NULL").select("doc_id", "text")
    mirrored = docs.select(-F.col("doc_id") - 1, F.reverse("text"))
    found = {r.doc_id: r.score for r in matching.score(docs.unionAll(mirrored), F.col("doc_id") % 4 > 0).collect()}
    pairs = [(score, found[-doc - 1]) for doc, score in found.items() if doc >= 0 and doc % 4 == 0]
    assert sum(a > b for a, b in pairs) > 0.95 * len(pairs) > 20


def test_a_block_is_counted_in_little_memory_however_much_text_it_holds():
    # made up for the test: 16 MB of text in which the same words come again and again
    text = "the same few words of a made up text come again " * 40
    batch = pa.record_batch({"block": [7] * 500, "text": [text] * 500, "learn": [True] * 400 + [False] * 100})
    tracemalloc.start()
    found = pa.Table.from_batches(matching._census(iter([batch] * 17)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6
    counts = dict(zip(found["key"].to_numpy().view(np.uint64).tolist(), found["n"].to_pylist()))
    assert set(found["block"].to_pylist()) == {7} and len(counts) == found.num_rows
    assert counts[int(matching.END_TOKEN)] == 17 * 400
    assert sum(n for key, n in counts.items() if key < 1 << 63) == 17 * 400 * len(symbols(text))


def test_odd_texts_are_the_same_words_in_any_surroundings():
    from tagbrew.llm.words import NOT_SPACE, find_words

    together = find_words(pa.array(ODD_TEXTS), NOT_SPACE).hashes().tolist()
    alone = [h for t in ODD_TEXTS for h in find_words(pa.array([t], pa.string()), NOT_SPACE).hashes().tolist()]
    assert together == alone
    assert len(set(together)) == len({w for t in ODD_TEXTS for w in words_of(t)})
