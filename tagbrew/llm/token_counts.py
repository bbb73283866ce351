"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; dynamic programming over
the ends of pieces carries the best score and the number of pieces on the best path.
"""

from __future__ import annotations

import math

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagbrew.llm.common import map_columns, worker_model

BOUNDARY = "▁"
#: A character without a piece scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Counts of words are kept for reuse up to this many words per process.
CACHE_WORDS = 1_000_000


def piece_scores(model_path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model file with unigram scores.

    The file ranks its pieces by how early they were merged instead of giving probabilities;
    by Zipf's law the piece of rank r gets the log probability of 1 / (r + 1), up to a constant.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    return [(p, -math.log(rank + 1)) for rank, p in enumerate(pieces, 1)]


class PieceCounter:
    """Counts the pieces on the best path. Equal scores go to the path that ends in the longer
    piece, and neighbouring unknown characters make one token, as unigram tokenizers do."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        if len(self.pieces):
            self.pieces.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word with its leading boundary mark."""
        marked = BOUNDARY + word
        n = len(marked)
        score, count, strange = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        found = self.pieces.iter(marked) if len(self.pieces) else iter(())
        end, match = next(found, (n, None))
        for at in range(n):
            best, via, single = -math.inf, -1, False
            while end == at:  # longest first
                length, own = match
                total = score[at + 1 - length] + own
                single |= length == 1
                if total > best:
                    best, via = total, at + 1 - length
                end, match = next(found, (n, None))
            if not single and score[at] + self.unknown > best:
                score[at + 1], strange[at + 1] = score[at] + self.unknown, True
                count[at + 1] = count[at] + (not strange[at])
            else:
                score[at + 1], count[at + 1] = best, count[via] + 1
        return count[n]

    def text(self, text: str | None) -> int:
        """Tokens of a text: every space starts a word, and so does the beginning."""
        if not text:
            return 0
        known, total = self.known, 0
        words = text.split(" ")
        if text[0] == " ":
            del words[0]
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.word(word)
                if len(known) >= CACHE_WORDS:
                    known.clear()
                if len(word) <= 64:
                    known[word] = n
            total += n
        return total


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``n_tokens``, the number of unigram tokens of every whole text (NULL or empty: 0).

    ``vocabulary`` lists pieces with log probabilities; ``\\u2581`` marks the start of a word.
    """
    frozen = tuple(vocabulary)

    def make():
        counter = worker_model(PieceCounter, frozen)
        return lambda texts: [pa.array([counter.text(t) for t in texts], pa.int64())]

    return map_columns(docs, [text], make, [T.StructField("n_tokens", T.LongType())], drop=() if keep_text else (text,))
