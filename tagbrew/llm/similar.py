"""Near-duplicate documents: an exact Jaccard join of word n-gram sets that share a hash.

1. Each document becomes the set of its n-grams as 64-bit hashes, ordered by hash. Documents
   with equal sets are one from here on.
2. The ``SKETCH`` smallest hashes of each set are counted over all sets. Sets as similar as the
   threshold share most of these, so a set with too few hashes known from others has no link.
   What is left is counted in full: a set shares three quarters of itself with a similar one.
3. The remaining sets are joined in groups that share a hash. Within a group, the same count
   drops the sets that have little more in common than this hash, such as a licence line; only
   the others are compared, each pair in the group of the smallest hash that it shares.

Only links between different components are looked for, so a large group of near copies costs
about one comparison for each member. The first join groups by the smallest known hash, which
connects most copies; the second covers every hash by which a link could still be missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagbrew.functions.graph import components
from tagbrew.llm.common import map_columns, stored, worker_model

SKETCH = 64
#: Of a sketch's hashes, the share that a similar set has at least. At the similarity of 0.75 it
#: has three quarters on average, and fewer than this with a chance of 5 in 10**11.
LEAST_SHARED = 0.375
#: The first hash that two similar sets have in common is one of the smallest of both. At 0.75 each
#: hash of their union is common with a chance of three quarters, so that the first 16 all miss has
#: a chance of 2 in 10**10.
KEYS = 16
#: N-grams that one task joins at once, about; larger groups are split.
CELL = 4_000_000
#: Document ids up to this many are sent to every task to select the documents.
BROADCAST_IDS = 1_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_ROOT = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


class Shingler:
    """The sorted distinct n-gram hashes of a text, words in lower case for A to Z."""

    def __init__(self, n: int):
        self.n = n
        self.powers = np.ones(1, np.uint64)
        self.inverse = np.uint64(pow(int(_ROOT), -1, 1 << 64))
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 1 << 16)
            self.powers = np.cumprod(np.full(size, _ROOT)) * self.inverse
            self.inverses = np.cumprod(np.full(size, self.inverse)) * _ROOT

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), np.uint8)
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        if not len(start):
            return np.zeros(0, np.int64)
        self._grow(len(data) + 1)
        # a word's hash is the difference of two prefix sums, moved to position 0
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.powers[: len(data)])])
        words = _mixed((sums[end] - sums[start]) * self.inverses[start])
        width = min(self.n, len(words))
        grams = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            grams = _mixed(grams + words[k: len(words) - width + 1 + k])
        return np.unique(grams.view(np.int64))


def connected(grams: pa.ListArray, roots: np.ndarray, key: int, percent: int, complete: bool) -> dict[int, int]:
    """Join the sets ``grams``, which all hold the hash ``key``; those of equal ``roots`` are connected already.

    Returns the smallest root of its component for every root that has links to a smaller one.
    Pairs that share a hash below ``key`` are left to the join of that hash. Unless
    ``complete``, so are links between two sets that both have another link.
    """
    names, label = np.unique(roots, return_inverse=True)
    sizes = grams.value_lengths().to_numpy()
    order = np.argsort(sizes, kind="stable")
    hashes, items = np.unique(grams.take(pa.array(order)).flatten().to_numpy(), return_inverse=True)
    sizes, label = sizes[order], label[order]
    of = np.repeat(np.arange(len(sizes)), sizes)

    # only hashes found under several roots count, and a set with too few of them has no link
    before = np.inf
    while 0 < len(sizes) < 0.9 * before:
        one, several = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        one[items] = label[of]
        several[items[one[items] != label[of]]] = True
        inside = several[items]
        shared = np.bincount(of[inside], minlength=len(sizes))
        likely = 100 * shared >= percent * sizes
        inside &= likely[of]
        items, of, before = items[inside], (np.cumsum(likely) - 1)[of[inside]], len(sizes)
        sizes, label, shared = sizes[likely], label[likely], shared[likely]
    if not len(sizes):
        return {}

    starts = np.cumsum(shared) - shared
    below = items < hashes.searchsorted(key)
    below_items, below_of = items[below], of[below]
    marked, root, now = np.zeros(len(hashes), bool), np.arange(len(names)), label.copy()
    largest = np.bincount(label).argmax()
    for me in np.argsort(-shared / sizes, kind="stable"):
        if label[me] == largest if complete else now[me] != label[me]:
            continue
        # sizes that a similar set can have, given how much of this one is shared at all
        size, most = sizes[me], shared[me] * (100 + percent) // percent - sizes[me]
        low, high = sizes.searchsorted([-(-size * percent // 100), most + 1])
        needed = -(-percent * (size + sizes[low:high]) // (100 + percent))
        others = low + np.flatnonzero((shared[low:high] >= needed) & (now[low:high] != now[me]))
        if not len(others):
            continue
        mine = items[starts[me]: starts[me] + shared[me]]
        marked[mine] = True
        met = np.zeros(len(sizes), bool)
        met[below_of[marked[below_items]]] = True
        others = others[~met[others]]
        if len(others):
            ends = np.cumsum(shared[others])
            at = np.arange(ends[-1]) + np.repeat(starts[others] - ends + shared[others], shared[others])
            overlap = np.add.reduceat(marked[items[at]], ends - shared[others], dtype=np.int64)
            similar = now[others[overlap >= needed[others - low]]]
            if len(similar):
                merged = np.append(similar, now[me])
                now[np.isin(now, merged)] = root[np.isin(root, merged)] = merged.min()
        marked[mine] = False
    return {int(names[i]): int(names[j]) for i, j in enumerate(root) if i != j}


def _joined(cells: DataFrame, key: list[str], percent: int, complete: bool) -> DataFrame:
    """Join the sets of each cell, given as ``hash``, ``root`` (equal: connected) and ``grams``.

    Returns ``node``-``root``: each root with links to a smaller one, and the smallest of its component.
    """
    def join(cell: pa.Table) -> pa.Table:
        found = connected(cell["grams"].combine_chunks(), cell["root"].to_numpy(), cell["hash"][0].as_py(), percent, complete)
        return pa.table({"node": pa.array(list(found), pa.int64()), "root": pa.array(list(found.values()), pa.int64())})

    return cells.groupBy(*key).applyInArrow(join, "node long, root long")


def _with_company(sets: DataFrame, hashes: str, least: float) -> DataFrame:
    """The sets of which at least the share ``least`` of ``hashes`` also occurs in other sets."""
    alone = (
        sets.select("set_id", F.explode(hashes).alias("hash")).groupBy("hash")
        .agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("set_id")).where("n = 1")
        .groupBy("set_id").agg(F.count(F.lit(1)).alias("alone"))
    )
    size = F.size(hashes)
    return sets.join(alone, "set_id", "left").where(
        size - F.coalesce("alone", F.lit(0)) >= F.ceil(size * F.lit(least))
    ).drop("alone")


def _keys(sets: DataFrame) -> DataFrame:
    """Per set its size and ``keys``, those of its ``KEYS`` smallest hashes that others have too."""
    hashes = sets.select("set_id", F.size("grams").alias("size"), F.explode(F.slice("grams", 1, KEYS)).alias("hash"))
    known = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    return hashes.join(known, "hash").groupBy("set_id", "size").agg(F.sort_array(F.collect_list("hash")).alias("keys"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", n: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of ``n``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest id reachable by links. A text with fewer
    words is one shingle; NULL or a text without words has none and links with nothing. Rows
    without id take part but cannot name a component. Repeated rows stay repeated.
    """
    def set_ids(found):
        return pa.array([xxhash.xxh64_intdigest(x.tobytes()) - (1 << 63) for x in found], pa.int64())

    def sketches():
        shingles = worker_model(Shingler, n)

        def compute(texts):
            found = [shingles(t) for t in texts]
            return [
                pa.array([len(x) for x in found], pa.int64()),
                set_ids(found),
                pa.array([x[:SKETCH] for x in found], pa.list_(pa.int64())),
            ]
        return compute

    def grams():
        shingles = worker_model(Shingler, n)

        def compute(texts):
            found = [shingles(t) for t in texts]
            return [set_ids(found), pa.array(found, pa.list_(pa.int64()))]
        return compute

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = stored(map_columns(rows, ["text"], sketches, [
        T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()),
        T.StructField("sketch", T.ArrayType(T.LongType())),
    ], drop=("text",)))
    distinct = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("sketch").alias("sketch")
    )
    likely = stored(_with_company(distinct, "sketch", LEAST_SHARED).select("set_id", "doc_id"))
    ids = likely.select("doc_id").distinct()
    texts = rows.join(F.broadcast(ids) if likely.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")
    full = stored(
        map_columns(texts, ["text"], grams, [
            T.StructField("set_id", T.LongType()), T.StructField("grams", T.ArrayType(T.LongType())),
        ], drop=("text",)).join(likely, ["doc_id", "set_id"]).drop("doc_id").dropDuplicates(["set_id"])
    )
    # a set shares at least this part of itself with a similar one
    full = stored(_with_company(full, "grams", percent / 100))
    known = stored(_keys(full))

    # first join: one group for each set; a large group's parts share its smallest set
    weighed = full.join(known, "set_id").select("set_id", "grams", F.get("keys", F.lit(0)).alias("hash"))
    groups = weighed.groupBy("hash").agg(
        F.count(F.lit(1)).alias("n"), F.min("set_id").alias("anchor"),
        F.ceil(F.sum(F.size("grams")) / CELL).cast("int").alias("parts"),
    ).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    cells = weighed.join(groups, "hash").select(
        "hash", "set_id", "grams", F.col("set_id").alias("root"),
        F.explode(F.when(F.col("set_id") == F.col("anchor"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))).alias("part"),
    )
    # the shared smallest set names its component in every part
    first = stored(_joined(cells, ["hash", "part"], percent, complete=False))

    # second join: every hash by which sets of different components could still be linked
    keys = (
        known.select("set_id", "size", F.explode("keys").alias("hash"))
        .join(first.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("hash", "set_id", "size", F.coalesce("root", "set_id").alias("root"))
    )
    # (one is enough of those that the same sets hold)
    open_groups = keys.groupBy("hash").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.sum("size") / CELL).cast("int").alias("parts"),
        F.count(F.lit(1)).alias("n"), F.bit_xor("set_id").alias("members"),
    ).where("low != high").groupBy("members", "n", "parts").agg(F.min("hash").alias("hash")).select("hash", "parts")
    pairs = keys.join(open_groups, "hash").join(full, "set_id").withColumn("own", own).select(
        "hash", "set_id", "root", "grams", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    second = components(_joined(pairs, ["hash", "low", "high"], percent, complete=True).toDF("a", "b"), keep=stored)

    final = stored(
        first.withColumnRenamed("root", "middle").join(second.select(F.col("node").alias("middle"), "root"), "middle", "left")
        .select(F.col("node").alias("set_id"), F.coalesce("root", "middle").alias("root"))
        .unionAll(second.toDF("set_id", "root"))
    )
    labelled = sets.drop("sketch").join(final, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("root")
    )
    # stored, so that the join can split the rows of a large component
    smallest = stored(labelled.where("root IS NOT NULL").groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").drop("n"))
    return labelled.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
