"""Packing of documents into training sequences by multiway differencing.

Documents are tokenised and cut into pieces of at most one sequence. Full pieces are sequences
by themselves. The others are divided into near-equal windows by the largest differencing
method of Karmarkar and Karp: every piece starts as a partition with one filled window; the two
partitions with the largest imbalance are merged, the fullest windows of one meeting the
emptiest of the other, until one partition is left.
"""

from __future__ import annotations

import heapq
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tagbrew.llm.common import byte_characters, parts, replaced, small_batches, worker_model

#: Windows that are filled at once.
GROUP = 48
#: Words whose tokens one process keeps before it starts anew.
CACHE_WORDS = 600_000


@dataclass(frozen=True)
class Piece:
    """Consecutive tokens of a document: ids as little-endian unsigned 32-bit numbers."""

    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[: 4 * at]), replace(self, start=self.start + at, ids=self.ids[4 * at:])


class WordEncoder:
    """Token ids of whole texts for byte-level BPE tokenizers that lower-case and split at white space."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.letters = byte_characters()
        self.known: dict[str, bytes] = {}

    def _letters(self, word: str) -> str | None:
        """The word as the tokenizer lower-cases it, if only letters come out, which are never split."""
        if word.isalpha() and "\u03a3" not in word:  # this letter changes with its neighbours
            lower = unicodedata.normalize("NFC", word).lower()
            return lower if lower.isalpha() else None
        return None

    def _ids(self, word: str) -> bytes:
        if (lower := self._letters(word)) is not None:  # the merges can be applied directly
            if (found := self.known.get(lower)) is None:
                data = "".join([self.letters[b] for b in lower.encode()])
                found = array("I", [t.id for t in self.tokenizer.model.tokenize(data)]).tobytes()
                self.known[lower] = found
            return found
        if word[-1] in ",." and self._letters(word[:-1]) is not None:
            return self._ids(word[:-1]) + self.known[word[-1]]
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # space to Python, not to the tokenizer
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        known, words = self.known, text.split()
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            new = {w for w in words if w not in known}
            if len(known) + len(new) > CACHE_WORDS:
                known.clear()
                new = set(words)
            for mark in ",.":
                known[mark] = array("I", self.tokenizer.encode(mark, add_special_tokens=False).ids).tobytes()
            for word in new:
                known[word] = self._ids(word)
            return b"".join([known[w] for w in words])


def differencing(sizes: np.ndarray, k: int) -> np.ndarray:
    """The window (0 to k - 1) of each piece, with window sums as equal as the method gets them.

    A partition is a list of k window sums in falling order, and its imbalance the first less
    the last. Merging adds the sums of one to those of the other in opposite order.
    """
    n = len(sizes)
    if k == 1 or n <= k:
        return np.arange(n) % k
    heap, sums, windows = [], {}, {}
    for i, size in enumerate(sizes.tolist()):
        heap.append((-size, i))
        sums[i], windows[i] = np.array([size]), [[i]]  # further windows are empty
    heapq.heapify(heap)
    label = n
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        x, y, p, q = sums.pop(a), sums.pop(b), windows.pop(a), windows.pop(b)
        if len(x) + len(y) <= k:  # the fullest windows of each meet only empty ones
            total, merged = np.concatenate([x, y]), p + q
        else:
            wide = np.zeros(k, np.int64)
            wide[: len(x)] = x
            wide[k - len(y):] += y[::-1]
            merged = [p[j] if j < len(p) else [] for j in range(k)]
            for j, items in enumerate(q):
                merged[k - 1 - j] = merged[k - 1 - j] + items
            total = wide
        order = np.argsort(-total, kind="stable")
        sums[label], windows[label] = total[order], [merged[j] for j in order.tolist()]
        lowest = sums[label][-1] if len(total) == k else 0
        heapq.heappush(heap, (-int(sums[label][0] - lowest), label))
        label += 1
    found = np.zeros(n, np.int64)
    for window, items in enumerate(windows.popitem()[1]):
        found[items] = window
    return found


def divide(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Place pieces in near-equal windows of at most ``capacity`` tokens.

    Starts with as few windows as can hold all tokens. What a window gets beyond its capacity is
    cut off its longest piece and moved to the emptiest ones, so windows stay near-equal; if
    the moved pieces find no room, the number of windows rises and all are divided anew.
    """
    sizes = np.array([p.length for p in pieces], np.int64)
    k = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        windows: list[list[Piece]] = [[] for _ in range(k)]
        for piece, window in zip(pieces, differencing(sizes, k).tolist()):
            windows[window].append(piece)
        room = [capacity - sum(p.length for p in w) for w in windows]
        surplus: list[Piece] = []
        for j, window in enumerate(windows):
            while room[j] < 0:
                window.sort(key=lambda p: p.length)
                longest = window.pop()
                keep, rest = longest.cut(max(0, longest.length + room[j]))
                window += [keep] * (keep.length > 0)
                surplus.append(rest)
                room[j] += rest.length
        free = [(-r, j) for j, r in enumerate(room) if r > 0]
        heapq.heapify(free)
        while surplus and free:
            piece, (least, j) = surplus.pop(), heapq.heappop(free)
            fits, rest = piece.cut(min(piece.length, -least))
            windows[j].append(fits)
            surplus += [rest] * (rest.length > 0)
            if least + fits.length < 0:
                heapq.heappush(free, (least + fits.length, j))
        if not surplus:
            return windows
        k += 1


PIECE_FIELDS = [
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
]


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, doc_id: str = "doc_id",
         text: str = "text", with_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most ``capacity`` tokens.

    Every document is the tokens of its whole text (NULL: none) and ``end_id``. The result has
    a row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, with
    ``with_ids``, the ``ids``. Each task packs the rows it reads, so texts are not shuffled;
    repeated rows and ids are packed like any other. The tokenizer must split at white space.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    fields = PIECE_FIELDS + [T.StructField("ids", T.ArrayType(T.LongType()))] * with_ids
    schema = replaced(docs.select(doc_id).schema, fields)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_model(WordEncoder, tokenizer_json)
        sequence = TaskContext.get().partitionId() << 36
        waiting: list[Piece] = []
        held = 0

        def rows(windows: list[list[Piece]], key_type: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence
            placed = [(p, sequence + k) for k, window in enumerate(windows) for p in window]
            offsets = [o for window in windows for o in accumulate([p.length for p in window[:-1]], initial=0)]
            sequence += len(windows)
            columns = [
                pa.array([p.doc for p, _ in placed], key_type),
                pa.array([p.start for p, _ in placed], pa.int64()), pa.array([p.length for p, _ in placed], pa.int64()),
                pa.array([crc32(p.ids) for p, _ in placed], pa.int64()),
                pa.array([p.doc_tokens for p, _ in placed], pa.int64()),
                pa.array([s for _, s in placed], pa.int64()), pa.array(offsets, pa.int64()),
            ]
            if with_ids:
                columns.append(pa.array([np.frombuffer(p.ids, "<u4") for p, _ in placed], pa.list_(pa.int64())))
            return pa.RecordBatch.from_arrays(columns, [f.name for f in schema.fields])

        key_type = None
        for batch in parts(batches):
            key_type, ready = batch.column(0).type, []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = Piece(doc, start, ids[4 * start: 4 * (start + capacity)], total)
                    if piece.length == capacity:
                        ready.append([piece])
                        continue
                    held += piece.length
                    if held < GROUP * capacity:
                        waiting.append(piece)
                        continue
                    held -= GROUP * capacity  # the group is filled to the last token
                    last, rest = piece.cut(piece.length - held)
                    ready += divide([*waiting, last], capacity)
                    waiting = [rest] * (held > 0)
            if ready:
                yield rows(ready, key_type)
        if waiting:
            yield rows(divide(waiting, capacity), key_type)

    return docs.select(doc_id, text).mapInArrow(run, schema)
