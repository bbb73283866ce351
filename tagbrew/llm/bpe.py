"""Byte-level BPE encoding that reuses passages shared between documents, and decoding.

A rolling hash over a text's characters decides where it is cut, so a passage is cut alike in
whatever document it stands. Each chunk seen before is taken from a cache. Encoding a chunk
alone is right except near its ends, where a token may reach over the cut: there the text
between the nearest safe positions of both sides is encoded again, and from a safe position
on the chunk's own tokens and those of the whole text agree.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagbrew.llm.common import byte_characters, map_columns, worker_model

#: How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space that is too long for the pattern, which would run out of stack. All of it but the last
#: character, which belongs to what follows, is one piece.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Characters that the rolling hash looks at, and the mean length of a chunk (a power of two).
WINDOW, CHUNK = 16, 512
#: Characters that the caches of one process hold before they start anew.
CACHE_CHARS = 24_000_000
_BASE, _MIX = 0x01000193, 0x9E3779B1


def cuts(text: str) -> list[int]:
    """Positions where the rolling hash of the ``WINDOW`` characters before them has zero top bits."""
    h = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").copy()
    power, width = np.uint32(_BASE), 1
    with np.errstate(over="ignore"):
        while width < WINDOW and len(h) > width:  # hashes of 2, 4, 8, 16 characters
            h = h[:-width] * power + h[width:]
            power, width = power * power, 2 * width
        if width < WINDOW:
            return []
        h *= np.uint32(_MIX)
    return (np.flatnonzero(h < (1 << 32) // CHUNK) + WINDOW).tolist()


def _safe(text: str, near_end: bool) -> int:
    """The first or last position where a token starts in any surroundings: a single space
    between two characters that are no white space. -1 if there is none."""
    find = text.rfind if near_end else text.find
    at = find(" ")
    while at >= 0:
        if 0 < at < len(text) - 1 and not text[at - 1].isspace() and not text[at + 1].isspace():
            return at
        at = text.rfind(" ", 0, at) if near_end else text.find(" ", at + 1)
    return -1


class ChunkEncoder:
    """Encodes whole texts exactly as the tokenizer file says, chunk by chunk."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        merged = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"]["".join(m)] for m in merged]
        if order != sorted(order) or spec["pre_tokenizer"].get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("not a byte-level BPE tokenizer whose ids follow its merges")
        self.bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.ranks = ranks
        self.special = special
        self.at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.bytes = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.chunks: dict[str, tuple[str, np.ndarray, str] | None] = {}
        self.joins: dict[str, np.ndarray] = {}
        self.held = 0

    @cached_property
    def piece(self) -> tiktoken.Encoding:
        """Merges a text without splitting it first."""
        return tiktoken.Encoding("piece", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def _plain(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self.bpe.encode_to_numpy(text[start:run.start()], disallowed_special=()), self.piece.encode_to_numpy(text[run.start():end])]
            start = end
        parts.append(self.bpe.encode_to_numpy(text[start:], disallowed_special=()))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    def _hold(self, cache: dict, key: str, value):
        self.held += len(key)
        if self.held > CACHE_CHARS:
            self.chunks.clear()
            self.joins.clear()
            self.held = len(key)
        cache[key] = value
        return value

    def _chunk(self, chunk: str) -> tuple[str, np.ndarray, str] | None:
        """Text before the first safe position, tokens between the outer two, text after the last."""
        if chunk in self.chunks:
            return self.chunks[chunk]
        first, last = _safe(chunk, False), _safe(chunk, True)
        parts = None if first < 0 else (chunk[:first], self._plain(chunk[first:last]), chunk[last:])
        return self._hold(self.chunks, chunk, parts)

    def _join(self, text: str) -> np.ndarray:
        found = self.joins.get(text)
        return self._hold(self.joins, text, self._plain(text)) if found is None else found

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):  # such a token may lie across any cut
            return np.concatenate([
                np.array([self.special[part]], np.uint32) if part in self.special else self._plain(part)
                for part in self.at_special.split(text)
            ])
        parts, pending, start = [], "", 0
        for end in [*cuts(text), len(text)]:
            chunk = text[start:end]
            start = end
            found = self._chunk(chunk)
            if found is None:  # no safe position: the join reaches over the whole chunk
                pending += chunk
                continue
            parts += [self._join(pending + found[0]), found[1]]
            pending = found[2]
        parts.append(self._join(pending))
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", decode: bool = False, keep_text: bool = True) -> DataFrame:
    """Append ``ids``, the tokens of every whole text; with ``decode`` also ``decoded``, their text.

    ``tokenizer_path`` names a byte-level BPE file, read where the job is planned. NULL counts
    as the empty text, which has no tokens. Strings of special tokens become those tokens.
    The caches serve one Python worker, so a shared passage is encoded once in each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def make():
        coder = worker_model(ChunkEncoder, tokenizer_json)

        def compute(texts):
            found = [coder.encode(t or "") for t in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            made = [pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))]
            if decode:
                made.append(pa.array([coder.decode(x) for x in found], pa.string()))
            return made
        return compute

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField("decoded", T.StringType())] * decode
    return map_columns(docs, [text], make, fields, drop=() if keep_text else (text,))
