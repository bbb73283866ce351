"""Quality measures against a plain Python version; host rates on hand-made hosts."""

import random
import re
from collections import Counter

from tagbrew.llm import jobs, quality
from tagbrew.llm.common import read

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures(spark, odd_docs, small):
    for docs in (odd_docs, read(spark, small, "documents", "doc_id", "text", "source")):
        texts = {r.doc_id: r.text for r in docs.collect()}
        rows = quality.judge(docs).collect()
        assert len(rows) == docs.count()
        for row in rows:
            assert tuple(row[m] for m in MEASURES) == expected(texts[row.doc_id])
            n, repeat = row.n_words, row.n_repeat_words
            assert row.base_failed == (n < 10 or 100 * repeat > 20 * n)
            assert not (row.base_failed and row.kept)
    assert quality.judge(odd_docs.limit(0)).count() == 0


def test_overlapping_windows(spark):
    texts = ["a b c d e a b c d e", "a a a a a a a", "a b c d e f a b c d e f g", "x a b c d e y a b c d e z " * 2]
    rows = quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.n_repeat_words for r in sorted(rows, key=lambda r: r.doc_id)] == [expected(t)[-1] for t in texts]


def test_hosts_are_judged_by_shrunken_rates(spark):
    """Ten clean hosts, one bad one, and one whose only document fails: that is too little to condemn it."""
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(100 * h + i, good, f"host{h}") for h in range(10) for i in range(20)]
    rows += [(5000 + i, good if i < 4 else "# # # " * 10, "bad") for i in range(60)]
    rows += [(6000, "too short", "small"), (7000, good, None)]
    out = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(out[100 * h + i].kept for h in range(10) for i in range(20))
    assert not out[5000].kept and not out[5000].base_failed and out[5000].host_rate > 0.5
    assert out[6000].host_rate < 1 and not out[6000].kept
    assert out[7000].kept and out[7000].host_rate is None


def test_small_hosts_that_differ_by_chance_lose_no_clean_document(spark):
    """4,000 hosts of five documents each; every document fails with the same chance of a fifth."""
    rng = random.Random(11)
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(k, "too short" if rng.random() < 0.2 else good, f"host{k % 4000}") for k in range(20_000)]
    out = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert out.where("n_words = 40 AND NOT kept").count() == 0


def test_clean_documents_stay(spark, small):
    labels = read(spark, small, "labels", "doc_id", "quality").where("quality = 1")
    kept = jobs.judge_quality(spark, small).where("NOT base_failed").join(labels, "doc_id").select("kept").collect()
    assert sum(r.kept for r in kept) >= 0.97 * len(kept)
