"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a sample of a language, one after the
other. The better the language fits, the longer the phrases and the fewer are needed. The
suffix automaton of the sample recognises exactly its substrings, so following transitions
from the start state yields the longest match.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tagbrew.llm.common import map_columns, worker_model

UNKNOWN = "und"
#: Texts are parsed in pieces of this many symbols, side by side; a piece ends a phrase.
PIECE = 512
_SPACE, _STRANGE = 0, 1


def sample_texts(docs: DataFrame, lang: str = "lang", text: str = "text", doc_id: str = "doc_id",
                 docs_per_language: int = 64, chars_per_language: int = 32_000) -> dict[str, str]:
    """A bounded sample of labelled text per language, the same for every run.

    Takes the ``docs_per_language`` documents with the smallest hash of their id and an equal
    share of ``chars_per_language`` from each. Rows without label, text or id are not used.
    """
    per_doc = chars_per_language // docs_per_language
    first = Window.partitionBy(lang).orderBy("_h", doc_id)
    chosen = (
        docs.where(F.col(lang).isNotNull() & F.col(doc_id).isNotNull() & F.col(text).isNotNull())
        .select(lang, doc_id, F.xxhash64(doc_id).alias("_h"))
        .withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= docs_per_language)
        .select(doc_id).collect()
    )
    rows = (
        docs.where(F.col(doc_id).isin([r[0] for r in chosen]) & F.col(lang).isNotNull() & F.col(text).isNotNull())
        .select(lang, doc_id, F.substring(text, 1, 2 * per_doc).alias("t")).collect()
    )
    found: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        found.setdefault(row[0], []).append(row[2])
    # short documents leave room that longer ones fill
    return {k: " ".join(sorted(v, key=len))[-chars_per_language:] for k, v in sorted(found.items())}


def _symbols(samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Symbol of every code point: 0 for what is no letter, 1 for letters no sample has."""
    letters = sorted({c for _, t in samples for c in t.lower() if c.isalpha()})
    codes = {c: k + 2 for k, c in enumerate(letters)}
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            table[point] = codes.get(c.lower()[:1], _STRANGE)
    return table


def _encode(text: str, table: np.ndarray) -> np.ndarray:
    """Symbols of a text; a run of characters that are no letters counts as one space."""
    s = table[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    keep = np.ones(len(s), bool)
    keep[1:] = (s[1:] != _SPACE) | (s[:-1] != _SPACE)
    return s[keep]


def suffix_automaton(s: np.ndarray, width: int) -> np.ndarray:
    """Transition table (states x symbols) of the automaton of all substrings of ``s``; -1: none."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in s.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
        last = new
    table = np.full((len(step), width), -1, np.int32)
    for state, out in enumerate(step):
        table[state, list(out)] = list(out.values())
    return table


class CrossParser:
    """Counts phrases of many texts at once against the automaton of every language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [k for k, _ in samples]
        self.table = _symbols(samples)
        width = int(self.table.max()) + 1
        encoded = [_encode(t, self.table) for _, t in samples]
        self.automata = [suffix_automaton(s, width) for s in encoded]
        #: a phrase found in a longer sample says less: it costs the bits of a pointer into it
        self.bits = np.array([np.log2(len(s) + 2) for s in encoded])

    def phrases(self, pieces: np.ndarray, automaton: np.ndarray) -> np.ndarray:
        """Phrases per row; short rows are padded with -1 at the end."""
        flat, width = automaton.ravel(), automaton.shape[1]
        state = np.zeros(len(pieces), np.int64)
        count = np.ones(len(pieces), np.int64)
        for column in pieces.T:
            live = column >= 0
            symbol = np.where(live, column, 0)
            onward = flat[state * width + symbol]
            ended = (onward < 0) & live
            count += ended & (state > 0)
            # the next phrase starts with this symbol; one that no sample has is a phrase itself
            onward = np.where(ended, flat[symbol], onward)
            lost = (onward < 0) & live
            count += lost
            state = np.where(lost | ~live, 0, onward)
        return count

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        owners, rows = [], []
        for k, text in enumerate(texts):
            s = _encode(text, self.table) if text else np.zeros(0, np.uint16)
            if self.languages and (s > _SPACE).any():
                n = -(-len(s) // PIECE)
                padded = np.full(n * PIECE, -1, np.int32)
                padded[: len(s)] = s
                rows.append(padded.reshape(n, PIECE))
                owners.append(np.full(n, k))
        langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if rows:
            pieces, owner = np.concatenate(rows), np.concatenate(owners)
            cost = np.stack([
                bits * np.bincount(owner, self.phrases(pieces, a), len(texts)) for a, bits in zip(self.automata, self.bits)
            ], axis=1)
            order = np.argsort(cost, axis=1, kind="stable")
            for k in np.unique(owner).tolist():
                best = order[k, 0]
                langs[k] = self.languages[best]
                second = cost[k, order[k, 1]] if len(self.languages) > 1 else 2 * cost[k, best]
                scores[k] = float(1 - cost[k, best] / second)
        return langs, scores


def identify(docs: DataFrame, samples: dict[str, str], text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1, how far the second best language is behind).

    The language whose sample needs the fewest phrases, each weighted by the bits of a pointer
    into the sample, wins; equal costs go to the first language in order. Texts that are NULL
    or hold no letter get ``und`` and score 0, and so does every text if there is no sample.
    """
    frozen = tuple(sorted(samples.items()))

    def make():
        parser = worker_model(CrossParser, frozen)

        def compute(texts):
            langs, scores = parser.predict(texts)
            return pa.array(langs, pa.string()), pa.array(scores, pa.float64())
        return compute

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_columns(docs, [text], make, fields, drop=() if keep_text else (text,))
