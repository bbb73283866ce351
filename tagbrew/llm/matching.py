"""Language-model scores of texts by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts, nearest byte first, with the symbols seen after each. A
symbol is predicted from the longest context that has seen it; each longer one costs an escape,
and the symbols seen there are excluded further down.

The counts cover all learning texts and grow with them, so no worker holds the whole trie.
Documents are dealt into blocks of bounded size. Each block asks for the n-grams and words that
it holds; the trie answers in parts, one for each pair of nearest bytes; the answers are joined
back to the block, where every position looks up its code length.

Texts stream through the workers in small batches. A worker keeps the distinct n-grams and words
of one block, never the block's texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagbrew.llm.common import small_batches, stored
from tagbrew.llm.words import NOT_SPACE, Words, find_words, slices, tally

#: Bytes of context.
ORDER = 5
#: Bytes of text in a block, about.
BLOCK = 32 << 20
#: Ends every text; no byte of UTF-8 has this value.
END = 255
#: Bytes of text whose n-grams are listed at once (one longer text by itself).
SLICE = 1 << 18
#: N-grams that the trie handles at once, at least.
BATCH = 1 << 17
#: Rows that leave a worker at once, at most.
ROWS = 1 << 16
_SYMBOL, _WORD = np.uint64(8 * ORDER), np.uint64(1 << 63)
#: Stands for the end of a text among the words.
END_TOKEN = np.uint64((1 << 64) - 1)


def symbol_stream(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as symbols, words parted by one space, each text ended by ``END``.

    Returns the symbols, and where each text starts and ends. Between texts stand further
    ``END`` symbols, so no context reaches into the text before.
    """
    length = words.end - words.start
    size = np.bincount(words.text, length + 1, words.n_texts).astype(np.int64)
    size[size == 0] = 1
    stop = np.cumsum(size + ORDER - 1) + 1  # ORDER symbols stand before the first text
    begin = stop - size
    stream = np.full(int(stop[-1]) if len(stop) else 0, END, np.uint8)
    if len(length):
        before = np.cumsum(length + 1) - (length + 1)
        first = np.searchsorted(words.text, words.text, "left")
        at = begin[words.text] + before - before[first]
        letters = np.cumsum(length)
        stream[np.arange(letters[-1]) + np.repeat(at - letters + length, length)] = words.data[words.inside]
        same = words.text[1:] == words.text[:-1]
        stream[(at + length)[:-1][same]] = 32
    return stream, begin, stop


def grams(stream: np.ndarray) -> np.ndarray:
    """For each symbol from position ``ORDER`` on: itself in the top byte, then the context, nearest first."""
    padded = np.concatenate([stream, np.zeros(8, np.uint8)])
    whole = np.ndarray(max(0, len(stream) - ORDER), "<u8", padded, strides=(1,))
    return whole & np.uint64((1 << (8 * ORDER + 8)) - 1)


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Words]:
    """N-grams of all texts' symbols with the bounds of each text among them, word keys, and the words."""
    words = find_words(texts, NOT_SPACE)
    stream, begin, stop = symbol_stream(words)
    return grams(stream), begin - ORDER, stop - ORDER, words.hashes() | _WORD, words


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts; the keys of each part are distinct and in order."""
    keys, _ = tally(np.concatenate([some for some, _ in found]))
    n = np.zeros(len(keys), np.int64)
    for some, times in found:
        n[np.searchsorted(keys, some)] += times
    return keys, n


def _census(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams and words of a block, each with its count in the learning texts."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    waiting, block = 0, None
    for batch in batches:
        block = batch["block"][0].as_py()
        for learn in (True, False):
            for _, part in slices(batch["text"].filter(pc.equal(batch["learn"], learn)), SLICE):
                symbols, _, stop, words, _ = _keys(part)
                real = np.ones(len(symbols), bool)
                for k in range(ORDER - 1):  # the symbols between two texts
                    real[stop[:-1] + k] = False
                for some, times in (tally(symbols[real]), tally(words), (np.array([END_TOKEN]), np.array([len(part)]))):
                    found.append((some, times if learn else np.zeros(len(some), np.int64)))
                    waiting += len(some)
                if waiting > max(len(found[0][0]), ROWS):
                    found, waiting = [_merged(found)], 0
    keys, n = _merged(found)
    for at in range(0, len(keys), ROWS):
        some = keys[at:at + ROWS].view(np.int64)
        yield pa.record_batch({"block": np.full(len(some), block), "key": some, "n": n[at:at + ROWS]})


class ContextTrie:
    """Code lengths of n-grams under the trie; the two shortest contexts come as a table.

    ``pairs[a, s]`` tells how often symbol ``s`` came after byte ``a``.
    """

    def __init__(self, pairs: np.ndarray):
        self.pairs = pairs

    def code_lengths(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """log10 of each n-gram's probability; ``keys`` must hold all n-grams of their two nearest bytes."""
        symbol = (keys >> _SYMBOL).astype(np.int64)
        context = (keys & np.uint64((1 << (8 * ORDER)) - 1)).astype(np.int64)
        result, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
        below = np.zeros(len(keys), np.int64)  # node of the next longer context
        seen_below = np.zeros(len(keys), bool)
        for depth in range(ORDER, -1, -1):
            if depth >= 2:  # a node is a run of equal leading bytes
                _, node = np.unique(context >> (8 * (ORDER - depth)), return_inverse=True)
                edges, edge = np.unique(node * 256 + symbol, return_inverse=True)
                count = np.bincount(edge, n, len(edges))
                total = np.bincount(edges // 256, count)[node]
                kinds = np.bincount(edges // 256, count > 0)[node]
                count = count[edge]
            else:
                table = self.pairs if depth else self.pairs.sum(axis=0, keepdims=True)
                node = context >> (8 * (ORDER - 1)) if depth else np.zeros(len(keys), np.int64)
                count = table[node, symbol].astype(float)
                total, kinds = table.sum(axis=1)[node], (table > 0).sum(axis=1)[node]
            if depth < ORDER:  # take out the symbols that the longer context has seen
                once = np.zeros(len(keys), bool)
                once[np.unique(below * 256 + symbol, return_index=True)[1]] = True
                once &= seen_below
                total = total - np.bincount(below, count * once)[below]
                kinds = kinds - np.bincount(below, once)[below]
            seen = count > 0
            here = open_ & (kinds > 0)
            result[here] += np.log10(np.where(seen, count, kinds)[here] / (total + kinds)[here])
            open_ &= ~(here & seen)
            below, seen_below = node, seen
        # a symbol that was never seen: one of those that are left of 256
        left = 256 - int((self.pairs.sum(axis=0) > 0).sum())
        result[open_] -= np.log10(max(left, 1))
        return result


def _trie(counts: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability, of each n-gram in ``counts``."""
    spark = counts.sparkSession
    near = F.shiftrightunsigned("key", 8 * (ORDER - 1)).bitwiseAND(F.lit(255)).alias("near")
    symbol = F.shiftrightunsigned("key", 8 * ORDER).alias("symbol")
    pairs = np.zeros((256, 256), np.int64)  # 65,536 rows at most
    for row in counts.where("n > 0").groupBy(near, symbol).agg(F.sum("n").alias("n")).toLocalIterator():
        pairs[row.near, row.symbol] = row.n
    shared = spark.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ContextTrie(shared.value)

        def answered(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"key": keys, "value": trie.code_lengths(keys.view(np.uint64), n)})

        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:  # sorted by their two nearest bytes, of which each batch keeps all n-grams
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            n = np.concatenate([n, batch.column("n").to_numpy()])
            if len(keys) >= BATCH:
                part = keys >> (8 * (ORDER - 2)) & 0xFFFF
                at = int(np.searchsorted(part, part[-1]))
                if at:
                    yield answered(keys[:at], n[:at])
                    keys, n = keys[at:], n[at:]
        if len(keys):
            yield answered(keys, n)

    part = F.shiftrightunsigned("key", 8 * (ORDER - 2)).bitwiseAND(F.lit(0xFFFF))
    dealt = counts.withColumn("part", part).repartition("part").sortWithinPartitions("part")
    return dealt.select("key", "n").mapInArrow(run, "key long, value double")


class Lookup:
    """Finds the values of many keys at once; ``known`` is in order. Other keys get any value."""

    def __init__(self, known: np.ndarray, values: np.ndarray):
        self.known, self.values = known, values
        self.shift = np.uint64(63 - len(known).bit_length())
        self.row = np.zeros(2 << len(known).bit_length(), np.int32)
        self.row[self._place(known)] = np.arange(len(known), dtype=np.int32)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.row[self._place(keys)]
        missed = np.flatnonzero(self.known[at] != keys)  # another key took the place
        at[missed] = np.minimum(np.searchsorted(self.known, keys[missed]), len(self.known) - 1)
        return self.values[at]


class BlockValues:
    """What the trie and the word counts answered to one block, to score the block's texts with."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        cut = int(np.searchsorted(keys, _WORD))
        self.code_length, self.count_of = Lookup(keys[:cut], values[:cut]), Lookup(keys[cut:], values[cut:])
        self.end_count = values[-1]  # the end of text has the largest key

    def scored(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Per slice of texts: words, known tokens, sum of the tokens' log10(count + 1), and the model's score."""
        for _, part in slices(texts, SLICE):
            symbols, begin, stop, word_keys, words = _keys(part)
            lengths = np.append(self.code_length(symbols), 0.0)
            score = np.add.reduceat(lengths, np.stack([begin, stop], axis=1).ravel())[::2]
            count = self.count_of(word_keys)
            yield (
                np.bincount(words.text, minlength=words.n_texts),
                np.bincount(words.text, count > 0, words.n_texts).astype(np.int64) + int(self.end_count > 0),
                np.bincount(words.text, np.log10(count + 1), words.n_texts) + np.log10(self.end_count + 1),
                score,
            )


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches cut where ``column`` changes, each piece with its value there."""
    for batch in batches:
        value = batch[column].to_numpy()
        edges = [0, *(np.flatnonzero(value[1:] != value[:-1]) + 1), len(value)]
        for start, stop in zip(edges, edges[1:]):
            if start < stop:
                yield int(value[start]), batch.slice(start, stop - start)


def score(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with a model learnt from those for which ``learn`` holds.

    Words are what stands between ASCII white space, A to Z in lower case; each text has one
    more token, its end. The result has a row per document: ``doc_id``, ``learnt`` (whether
    it was learnt from), ``n_tokens``, ``n_known`` (tokens that occur in learning texts),
    ``train_tokens`` (all tokens of those), ``base_score`` (log10 probability by single words,
    add-one smoothed) and ``score`` (log10 probability by the model, which reads the same tokens
    as bytes: words parted by single spaces, then the end).

    NULL counts as the empty text, whose only token is the end. A NULL in ``learn`` counts as
    false. Repeated rows are learnt from and scored as often as they stand there. Without any
    learning text all symbols are equally likely.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    tasks = 4 * blocks  # so few tasks get more than one block
    asked = stored(rows.repartition(tasks, "block").groupBy("block").applyInArrow(_census, "block long, key long, n long"))
    counts = stored(asked.groupBy("key").agg(F.sum("n").alias("n")))
    tokens = counts.where("key < 0")
    n_train, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = stored(_trie(counts.where("key >= 0")).unionAll(tokens.select("key", F.col("n").cast("double"))))

    # each block's answers stand before its texts
    place = F.shiftleft("block", 1)
    texts = rows.select((place + 1).alias("place"), F.lit(0).cast("long").alias("key"), F.lit(0.0).alias("value"),
                        F.struct("doc_id", "text", "learn").alias("doc"))
    answers = asked.select("block", "key").join(values, "key").select(
        place.alias("place"), "key", "value", F.lit(None).cast(texts.schema["doc"].dataType).alias("doc")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, block = [], [], None
        for place, piece in _runs(batches, "place"):
            if place % 2 == 0:
                block = None
                keys.append(piece["key"].to_numpy().copy())
                values.append(piece["value"].to_numpy().copy())
                continue
            if block is None:
                block = BlockValues(np.concatenate(keys).view(np.uint64), np.concatenate(values))
                keys, values = [], []
            doc_id, text, learn = piece["doc"].flatten()
            n_words, known, logs, total = map(np.concatenate, zip(*block.scored(text)))
            yield pa.record_batch({
                "doc_id": doc_id, "learnt": learn, "n_tokens": n_words + 1, "n_known": known,
                "train_tokens": np.full(len(n_words), n_train),
                "base_score": logs - (n_words + 1) * np.log10(n_train + distinct + 1), "score": total,
            })

    kind = rows.schema["doc_id"].dataType.simpleString()
    dealt = answers.unionAll(texts).repartition(tasks, F.shiftright("place", 1)).sortWithinPartitions("place")
    return dealt.mapInArrow(
        run, f"doc_id {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
