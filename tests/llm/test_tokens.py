"""Encoding, packing and counting against the tokenizers library itself."""

import hashlib
import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from tagbrew.llm import bpe, jobs, packing, token_counts
from tagbrew.llm.common import read
from tests.llm.conftest import ODD_TEXTS


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def test_bpe_equals_the_library_and_decodes(spark, odd_docs, small):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    texts = texts_of(odd_docs)
    rows = bpe.encode(odd_docs, path("byte_bpe_50k.json"), decode=True).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    texts = texts_of(read(spark, small, "documents", "doc_id", "text"))
    for row in jobs.encode_documents(spark, small).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_very_long_white_space_and_odd_capitals():
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    coder = bpe.ChunkEncoder(open(path("byte_bpe_50k.json"), encoding="utf-8").read())
    space = " " * 1_000_000
    for text in (
        space, f"a{space}b", f"a{space}\nb.", "\n \t" * 20_000 + "x", f"one{space} ", "\u00a0" * 30_000 + "é", f"x {space}<|endoftext|>{space} y",
    ):
        assert coder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    words = packing.WordEncoder(open(path("word_bpe_49k.json"), encoding="utf-8").read())
    for text in ("the\u0130.", "\u0130stanbul, \u0130.", "\u0391\u03a3. \u03a3\u0391\u03a3,", "\u0958. \u0958a,", "\u01c5. \ufb01,", "\u212b."):
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_shared_passages_are_encoded_once():
    coder = bpe.ChunkEncoder(open(path("byte_bpe_50k.json"), encoding="utf-8").read())
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(4000)]
    passage = " ".join(words)
    coder.encode("Before it. " + passage)
    known = len(coder.chunks)
    assert known > 10
    coder.encode("Something else stands here, and then " + passage + " And an end.")
    assert len(coder.chunks) <= known + 2  # only the ends are new


def test_packing_places_every_token_once(spark, odd_docs, small):
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    for docs in (odd_docs.dropDuplicates(["doc_id"]), read(spark, small, "documents", "doc_id", "text")):
        texts = texts_of(docs)
        by_doc, by_sequence = defaultdict(list), defaultdict(list)
        for row in packing.pack(docs, path("word_bpe_49k.json")).collect():
            by_doc[row.doc_id].append(row)
            by_sequence[row.sequence_id].append(row)
        assert by_doc.keys() == texts.keys()
        for doc_id, pieces in by_doc.items():
            ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
            pieces.sort(key=lambda r: r.start)
            assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces[:-1]]).tolist()
            assert [i for r in pieces for i in r.ids] == ids
            assert all(r.doc_tokens == len(ids) and r.length == len(r.ids) > 0 for r in pieces)
            assert all(r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
        for pieces in by_sequence.values():
            pieces.sort(key=lambda r: r.offset)
            assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces[:-1]]).tolist()
            assert sum(r.length for r in pieces) <= 2048
        total = sum(r.length for pieces in by_doc.values() for r in pieces)
        tasks = len({s >> 36 for s in by_sequence})
        assert len(by_sequence) <= total // 2048 + tasks  # at most one sequence's worth of padding each


def test_differencing_is_near_equal():
    sizes = np.random.default_rng(2).integers(1, 400, 600)
    sums = np.bincount(packing.differencing(sizes, 20), sizes)
    assert len(sums) == 20 and sums.max() - sums.min() < 20
    assert sorted(np.bincount(packing.differencing(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]


def test_counts_equal_a_unigram_tokenizer(spark, odd_docs, small):
    vocabulary = token_counts.piece_scores(path("piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    for docs in (odd_docs, read(spark, small, "documents", "doc_id", "text")):
        texts = texts_of(docs)
        for row in token_counts.count_tokens(docs, vocabulary).collect():
            assert row.n_tokens == len(tokenizer.encode(texts[row.doc_id]).ids)


def test_ties_follow_the_tokenizer():
    # equal scores on purpose: several ways to cut "aaaa" are equally good
    vocabulary = [("▁", -1.0), ("a", -1.0), ("aa", -2.0), ("▁a", -2.0), ("aaa", -3.0), ("b", -4.0), ("ab", -5.0)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = token_counts.PieceCounter(tuple(vocabulary))
    for text in ("a", "aa", "aaaa", "aaaaaaa b aab", "abab aba", "xx a xy ", "zaz"):
        assert counter.text(text) == len(tokenizer.encode(text).ids), text


def test_empty_tables(spark, odd_docs):
    empty = odd_docs.limit(0)
    assert bpe.encode(empty, path("byte_bpe_50k.json")).count() == 0
    assert packing.pack(empty, path("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(empty, [("a", 0.0)]).count() == 0
    assert [r.n_tokens for r in token_counts.count_tokens(odd_docs.where("doc_id in (1, 4)"), []).collect()] == [0, 1]
