"""The conversation trie against one made of dictionaries."""

import hashlib
import random
import re
import zlib

import numpy as np

from tagbrew.llm import prefix_trie
from tagbrew.llm.jobs import conversation_prefixes


def rebuilt(rows):
    """Conversations by id, their openings taken from the first of every twenty."""
    own = {}
    for row in sorted(rows, key=lambda r: (r.turn is not None, r.turn or 0)):
        own.setdefault(row.conv_id, []).append((row.role or "", row.text or ""))
    result = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 4
        result[conv] = own.get(conv - conv % 20, [])[:h] + turns[h:]
    return result


def plain_trie(convs):
    members, below = {}, {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)
    saved, leaves, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        children = below.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children)
        leaves[node] = sum(leaves[c] for c in children) or 1
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def test_shared_openings_equal_the_plain_trie(spark, small, monkeypatch):
    for shard in (50, 1 << 20):  # many shards, and one
        monkeypatch.setattr(prefix_trie, "SHARD", shard)
        found = sorted(map(tuple, conversation_prefixes(spark, small).collect()), key=repr)
        assert found == plain_trie(rebuilt(spark.read.parquet(f"{small}/conversations.parquet").collect()))


def test_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD", 10)
    # made up: copies, missing numbers and texts, a conversation that continues another, a long one
    rows = [(c, t, "user", f"turn {t}", "x") for c in range(7) for t in range(3)] + [
        (7, None, None, None, "x"), (7, 1, "user", "a b", "x"), (8, 0, "user", "turn 0", "x"), (9, 0, "user", "", "x"),
        (9, 0, "user", "", "x"), (None, 1, "user", "lost", "x"), *((10, t, "bot", "same", "x") for t in range(120)),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    found = sorted(map(tuple, prefix_trie.prefix_trie(prefix_trie.conversations(turns)).collect()), key=repr)
    plain = {}
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        plain.setdefault(conv, []).append((role or "", text or ""))
    assert found == plain_trie(plain)
    assert prefix_trie.prefix_trie(prefix_trie.conversations(turns.limit(0))).count() == 0


def test_perfect_hash_has_no_gaps_and_knows_its_digests():
    rng = random.Random(3)
    for size in (1, 2, 3, 1000, 20_000):
        digests = np.frombuffer(rng.randbytes(16 * size), np.uint64).reshape(-1, 2)
        table = prefix_trie.PerfectHash(digests)
        assert sorted(table.slots(digests)) == list(range(size))
        assert (table.slots(digests ^ np.uint64(1)) == -1).all()
