"""A trie of shared conversation beginnings, kept in flat tables behind a minimal perfect hash.

A node is a distinct sequence of first turns, known by a digest of it. Conversations are dealt
into shards of bounded size, whatever they begin with. Each shard gives its nodes slots by a
minimal perfect hash, scatters its counts into flat arrays, and adds them up from the deepest
nodes to the root through the slots of the parents. A node that lies in several shards is
counted by one of them, the one with its smallest conversation, so the sums of all shards
add up to those of the whole trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagbrew.llm.common import stored

#: Turns in a shard, about.
SHARD = 1 << 20
ROOT = bytes(16)
_EMPTY = sha256(b"").hexdigest()


class PerfectHash:
    """Numbers distinct 16-byte digests from 0 without gaps, and finds the number of a digest.

    Digests are thrown onto a row of bits; those that land alone get the place, the others go on
    to the next row. A digest's number is the count of places taken before its own. The digest is
    kept with its number, so a foreign one is recognised.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []  # places taken before each position, per row
        left, taken = digests, 0
        while len(left):
            hits = np.bincount(self._place(left, len(self.levels), 2 * len(left)), minlength=2 * len(left))
            alone = hits == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
            left = left[~alone[self._place(left, len(self.levels) - 1, 2 * len(left))]]
            taken = int(self.levels[-1].max(initial=taken - 1)) + 1
        self.digests = np.zeros((taken, 2), np.uint64)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        h = (digests[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD) + digests[:, 1]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)
        return ((h >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        found = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for level, numbers in enumerate(self.levels):
            found[open_] = numbers[self._place(digests[open_], level, len(numbers))]
            open_ = open_[found[open_] < 0]
        return found

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The number of each digest, -1 for one that is not in the table."""
        found = self._slots(digests)
        return np.where((self.digests[found] == digests).all(axis=1) & (found >= 0), found, -1)


def _digests(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every beginning of every conversation, the empty one included."""
    names = ["shard", "conv_id", "node", "parent", "depth", "words", "ends"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    for batch in batches:
        rows: list[tuple] = []
        for shard, conv, turns in zip(*(batch.column(c).to_pylist() for c in ("shard", "conv_id", "turns"))):
            node = ROOT
            rows.append((shard, conv, node, None, 0, 0, not turns))
            for depth, turn in enumerate(turns, 1):
                parent, node = node, blake2b(node + turn["digest"], digest_size=16).digest()
                rows.append((shard, conv, node, parent, depth, turn["words"], depth == len(turns)))
            if len(rows) > 50_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def add_up(nodes: pa.Table) -> pa.Table:
    """Sums over the subtrees of one shard.

    ``nodes`` holds each ``node`` of the shard once, with its ``parent``, ``depth``, ``words``,
    ``part`` (its conversations in this shard), ``own`` (whether this shard counts the node),
    ``leaf`` and ``conv_id``, its smallest conversation anywhere.
    """
    keys, depth = _digests(nodes["node"]), nodes["depth"].to_numpy()
    table = PerfectHash(keys)
    slot = table.slots(keys)
    size = len(keys)
    own, leaf = nodes["own"].to_numpy().astype(np.int64), nodes["leaf"].to_numpy()
    parent, conv = np.full(size, -1), np.zeros(size, np.int64)
    saved, leaves, children = (np.zeros(size, np.int64) for _ in range(3))
    inner = depth > 0
    parent[slot[inner]] = table.slots(_digests(nodes["parent"].filter(pa.array(inner))))
    conv[slot] = nodes["conv_id"].to_numpy()
    saved[slot] = (nodes["part"].to_numpy() - own) * nodes["words"].to_numpy()
    leaves[slot] = own * leaf
    np.add.at(children, parent[slot[inner]], own[inner])
    order = slot[np.argsort(-depth, kind="stable")]
    for level in np.split(order, np.flatnonzero(np.diff(np.sort(-depth))) + 1):
        if parent[level[0]] >= 0:
            np.add.at(saved, parent[level], saved[level])
            np.add.at(leaves, parent[level], leaves[level])
    above = parent[slot]
    return pa.table({
        "node": nodes["node"], "parent_conv_id": pa.array(conv[above], mask=above < 0),
        "n_children": children[slot], "n_leaves": leaves[slot], "saved_tokens": saved[slot],
    })


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversations; rows come sorted by node and conversation."""
    node, running = None, sha256()
    for batch in batches:
        done = []
        for key, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if key != node:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = key, sha256(str(conv).encode())
            else:
                running.update(b",%d" % conv)
        yield pa.record_batch([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of a digest and the number of words per turn, in order.

    A turn without number comes first; turns with the same number come in the order of their
    digests. NULL in ``role`` or ``text`` counts as empty. Rows without ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn",
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "words"))).alias("turns"))


def share_openings(convs: DataFrame, leader: Column, turns: Column, most: int) -> DataFrame:
    """Replace the first ``turns`` (0 to ``most``) turns of each conversation by those of its ``leader``.

    Gives fewer turns if the leader has fewer, and none if there is no such conversation.
    """
    heads = convs.select(F.col("conv_id").alias("leader"), F.slice("turns", 1, most).alias("head"))
    return convs.withColumns({"leader": leader, "h": turns}).join(heads, "leader", "left").select(
        "conv_id", F.concat(
            F.slice(F.coalesce("head", F.slice("turns", 1, 0)), F.lit(1), F.col("h")),
            F.slice("turns", F.col("h") + 1, F.size("turns")),
        ).alias("turns"),
    )


def prefix_trie(convs: DataFrame) -> DataFrame:
    """The nodes of the trie of ``convs``, given as by :func:`conversations`, one row each.

    ``conv_id`` is the smallest conversation that begins with the node's turns, ``depth`` their
    number, ``parent_conv_id`` the smallest conversation of the node above (NULL for the root),
    ``n_convs`` the number of conversations, ``n_children`` that of next turns, ``n_leaves`` that
    of different whole conversations below that no other one continues, ``saved_tokens`` the
    words that need no second processing in the subtree if every node is processed once, and
    ``ends_sha256`` a digest of the ids of conversations that end here. No conversations: no
    nodes. A conversation is handled as a whole, its texts replaced by digests before.
    """
    convs = stored(convs)
    turns = convs.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(1 + turns // SHARD)).alias("shard")
    paths = stored(convs.select(shard, "conv_id", F.transform("turns", lambda t: F.struct(t.digest, t.words)).alias("turns")).mapInArrow(
        _prefixes, "shard long, conv_id long, node binary, parent binary, depth long, words long, ends boolean"
    ))
    parts = stored(paths.groupBy("shard", "node", "parent", "depth", "words").agg(
        F.count(F.lit(1)).alias("part"), F.count_if("ends").alias("ends"), F.min("conv_id").alias("first"),
    ))
    nodes = stored(parts.groupBy("node").agg(
        F.min("first").alias("conv_id"), F.sum("part").alias("n_convs"), F.sum("ends").alias("n_ends"), F.any_value("depth").alias("depth"),
    ))
    shards = parts.join(nodes.drop("depth"), "node").select(
        "shard", "node", "parent", "depth", "words", "part", "conv_id",
        (F.col("first") == F.col("conv_id")).alias("own"), (F.col("n_convs") == F.col("n_ends")).alias("leaf"),
    )
    sums = shards.groupBy("shard").applyInArrow(
        add_up, "node binary, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
    ).groupBy("node").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))
    )
    ends = paths.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _end_digests, "node binary, ends_sha256 string"
    )
    return nodes.join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"),
    )
