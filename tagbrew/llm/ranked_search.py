"""Ranked lexical search: the best documents for each query, by range maxima over posting lists.

Documents are indexed in groups. A posting list holds a term's documents in the group's order
with their impacts, the part of the score that the term adds. A sparse table over each list
answers which document has the highest impact in any range. For a query, ranges of documents
are searched best first: the summed maxima bound what a document of the range can score, a
range is split at its document of maximum impact, and ranges whose bound lies below the
best scores found so far are left out. Short ranges are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tagbrew.llm.common import small_batches, stored
from tagbrew.llm.words import LETTERS_DIGITS, find_words, slices, tally

#: Documents that are indexed together.
GROUP = 8192
#: Ranges that are bounded at once, and documents of a range that is scored whole.
AT_ONCE, SHORT = 256, 16
#: Queries that are searched in one pass over the documents.
QUERIES = 5000


@dataclass(frozen=True)
class Collection:
    """What a term's impact depends on: documents with terms, and all their terms with repeats."""

    documents: int
    terms: int

    def weight(self, df: np.ndarray) -> np.ndarray:
        return np.floor(1000 * np.log((2.0 * self.documents + 2) / (2.0 * df + 1))).astype(np.int64)

    def impact(self, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Impact of terms that occur ``tf`` times in documents of ``length`` terms, before weighting."""
        # in two steps, so that no product of two large counts is needed
        whole, rest = np.divmod(25 * length, self.terms)
        m = 75 + whole * self.documents + rest * self.documents // self.terms
        return 1_000_000_000 * tf // (1000 * tf + 12 * m)


class PostingLists:
    """Posting lists of a group of documents, one after the other, with their sparse tables."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int):
        order = np.lexsort((doc, term))
        self.n_docs = n_docs
        self.doc = doc[order]
        self.key = term[order] * n_docs + self.doc
        self.impact = np.append(impact[order], 0)  # the last one stands for an empty range
        longest = int(np.bincount(term).max(initial=1))
        best = np.arange(len(doc), dtype=np.int32)
        self.best = [best]  # per level, where the maximum of the next 1, 2, 4, ... postings is
        while (width := 1 << len(self.best)) <= longest:
            left, right = best[: len(doc) - width + 1], best[width // 2: len(doc) - width // 2 + 1]
            best = np.where(self.impact[left] >= self.impact[right], left, right)
            self.best.append(np.pad(best, (0, len(doc) - len(best))))
        self.best = np.stack(self.best)

    def maxima(self, terms: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """For each range of documents and each term, the posting with the highest impact; -1: none."""
        low = np.searchsorted(self.key, terms * self.n_docs + first[:, None])
        high = np.searchsorted(self.key, terms * self.n_docs + last[:, None], "right")
        width = high - low
        level = np.frexp(np.maximum(width, 1))[1] - 1
        left = self.best[level, np.minimum(low, len(self.doc) - 1)]
        right = self.best[level, np.maximum(high - (1 << level), 0)]
        return np.where(width > 0, np.where(self.impact[left] >= self.impact[right], left, right), -1)

    def scores(self, terms: np.ndarray, weights: np.ndarray, docs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.key, wanted := terms * self.n_docs + docs[:, None]), len(self.doc) - 1)
        return np.where(self.key[at] == wanted, self.impact[at], 0) @ weights

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all that may be among the best ``k``, ties included.

        Documents that score less than ``floor`` are not needed.
        """
        first, last = np.zeros(1, np.int64), np.full(1, self.n_docs - 1)
        bound = np.full(1, np.iinfo(np.int64).max)
        docs, scores = [], np.zeros(0, np.int64)
        while len(first):
            now = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(bound) > AT_ONCE else np.arange(len(bound))
            f, l = first[now], last[now]
            most = self.maxima(terms, f, l)
            gains = self.impact[most] * weights
            total = gains.sum(axis=1)
            live = total >= max(floor, 1)
            f, l, most, gains, total = f[live], l[live], most[live], gains[live], total[live]
            short = l - f < SHORT
            split = self.doc[most[np.arange(len(f)), gains.argmax(axis=1)]]
            runs = (l - f + 1)[short]
            whole = np.repeat(f[short] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            fresh = np.concatenate([whole, split[~short]])
            docs.append(fresh)
            scores = np.concatenate([scores, self.scores(terms, weights, fresh)])
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            f, l, s, total = f[~short], l[~short], split[~short], total[~short]
            first = np.concatenate([np.delete(first, now), f, s + 1])
            last = np.concatenate([np.delete(last, now), s - 1, l])
            bound = np.concatenate([np.delete(bound, now), total, total])
            keep = (first <= last) & (bound >= max(floor, 1))
            first, last, bound = first[keep], last[keep], bound[keep]
        found = np.concatenate(docs) if docs else np.zeros(0, np.int64)
        keep = scores >= max(floor, 1)
        return found[keep], scores[keep]


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, its number of terms, and number and count of each term that is in ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                words = find_words(texts, LETTERS_DIGITS)
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                keys, n = tally(words.text[known] * len(vocabulary) + at[known])
                ends = np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), pa.array(np.bincount(words.text, minlength=len(texts))),
                    pa.ListArray.from_arrays(ends, (keys % len(vocabulary)).astype(np.int32)), pa.ListArray.from_arrays(ends, n),
                ], ["doc_id", "length", "terms", "tf"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, length long, terms array<int>, tf array<long>")


def _best(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` best documents of each item, equal scores by smaller document."""
    order = np.lexsort((docs, -scores, items))
    ranks = np.arange(len(order)) - np.searchsorted(items[order], items[order])
    return order[ranks < k]


def _searched(postings: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, of: Collection, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query (its terms and how often it has each)."""
    shared = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        floors = np.ones(len(asked), np.int64)  # rises with the documents seen
        best = [np.zeros(0, np.int64) for _ in range(3)]

        def search(group: pa.Table) -> None:
            nonlocal best
            terms = group["terms"].combine_chunks()
            counts = np.diff(terms.offsets.to_numpy())
            ids, length = group["doc_id"].to_numpy(), group["length"].to_numpy()
            term = terms.flatten().to_numpy().astype(np.int64)
            if not len(term):
                return
            # documents with the same frequent terms and of similar length stand together
            row = np.repeat(np.arange(len(ids)), counts)
            frequent = np.argsort(-np.bincount(term), kind="stable")[:32]
            kinds = np.zeros(len(ids), np.int64)
            for bit, t in enumerate(frequent.tolist()):
                kinds[row[term == t]] |= 1 << (40 - bit)
            order = np.lexsort((length, kinds))
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            impact = of.impact(group["tf"].combine_chunks().flatten().to_numpy(), length[row])
            lists = PostingLists(place[row], term, impact, len(ids))
            found = []
            for q, (wanted, times) in enumerate(asked):
                if not len(wanted):
                    continue
                docs, scores = lists.search(wanted, times * weight[wanted], k, int(floors[q]))
                found.append((np.full(len(docs), q), ids[order[docs]], scores))
            best = [np.concatenate([a, *b]) for a, b in zip(best, zip(*found))]
            keep = _best(*best, k)
            best = [column[keep] for column in best]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) == k)
            floors[full] = best[2][np.searchsorted(best[0], full, "right") - 1]

        waiting, held = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP):
                part = batch.slice(start, GROUP)
                if held + part.num_rows > GROUP:
                    search(pa.Table.from_batches(waiting))
                    waiting, held = [], 0
                waiting.append(part)
                held += part.num_rows
        if held:
            search(pa.Table.from_batches(waiting))
        yield pa.record_batch(dict(zip(("query", "doc_id", "score"), best)))

    return postings.where(F.size("terms") > 0).mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents per query.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``queries`` has ``item_id`` and ``text``.
    Terms are runs of letters, digits and characters beyond ASCII, A to Z in lower case. The score
    is BM25 in whole numbers, so it is the same on every machine. Only scores above 0 count; equal
    ones are ordered by ``doc_id``. NULL texts have no terms. Rows without ``doc_id`` count in the
    statistics but are not found. Repeated rows are documents of their own. Queries are answered
    in blocks of ``QUERIES``, each with a pass over the postings of their terms.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    kind = queries.schema["item_id"].dataType
    rows = queries.select("item_id", "text").toLocalIterator()
    results = []
    while block := [row for row, _ in zip(rows, range(QUERIES))]:
        results.append(_answer(docs, [r.item_id for r in block], pa.array([r.text for r in block], pa.string()), kind, k))
    if not results:
        return docs.sparkSession.createDataFrame([], T.StructType([
            T.StructField("item_id", kind), T.StructField("rank", T.IntegerType()),
            T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType()),
        ]))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found


def _answer(docs: DataFrame, items: list, texts: pa.Array, kind: T.DataType, k: int) -> DataFrame:
    words = find_words(texts, LETTERS_DIGITS)
    vocabulary, number = np.unique(words.hashes(), return_inverse=True)
    if not len(vocabulary):  # nothing to look for
        vocabulary = np.zeros(1, np.uint64)
    asked = [tally(number[words.text == q]) for q in range(len(items))]
    postings = stored(_postings(docs, vocabulary))
    n_docs, n_terms = postings.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
        df[row.t] = row["count"]  # terms of the queries only
    of = Collection(n_docs, max(n_terms or 0, 1))
    found = _searched(postings.where("doc_id IS NOT NULL"), asked, of.weight(df), of, k)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(
        list(enumerate(items)), T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", kind)])
    )
    return top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
