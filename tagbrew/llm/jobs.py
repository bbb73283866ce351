"""The text operators applied to whole tables: ``job(spark, tables_dir) -> DataFrame``.

Tokenizer files are read from ``tokenizers``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagbrew.llm import bpe, html_text, language, matching, neighbours, packing, pii, prefix_trie, quality, ranked_search, similar, token_counts, warc
from tagbrew.llm.common import read
from tagbrew.session import job_dir


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's tokens and of the text they decode to."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    coded = bpe.encode(docs, tokenizer_file("byte_bpe_50k.json", tokenizers), decode=True, keep_text=False)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it and its source pass the rules."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text", "source")
    return quality.judge(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(read(spark, tables_dir, "pages", "page_id", "url", "html"), keep_html=False)


def held_out() -> F.Column:
    """True for the quarter of the documents that language identification never learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of three quarters of them."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text", "lang")
    samples = language.sample_texts(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), samples, keep_text=False).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def pack_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens, packed into sequences of 2,048."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json", tokenizers), with_ids=False)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar.near_duplicates(read(spark, tables_dir, "documents", "doc_id", "text"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = pii.sanitise(read(spark, tables_dir, "documents", "doc_id", "text"), keep_text=False)

    def count(kind):
        return F.size(F.filter("pii", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", *map(count, pii.KINDS),
        F.sha2(listed(F.filter("pii", lambda s: s.kind != pii.TERM)), 256).alias("base_sha256"),
        listed(F.col("pii")).alias("spans"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives in the shared folder, and list what they hold."""
    pages = read(spark, tables_dir, "pages", "page_id", "url", "html")
    archives = warc.write_archives(pages, job_dir(spark, "page-archives", tables_dir))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return neighbours.nearest(vectors, lambda vec_id: vec_id % 100 == 0)


def count_unigram_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Unigram token counts of every document."""
    vocabulary = token_counts.piece_scores(tokenizer_file("piece_bpe_32k.model", tokenizers))
    return token_counts.count_tokens(read(spark, tables_dir, "documents", "doc_id", "text"), vocabulary, keep_text=False)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from six sevenths of them."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return matching.score(docs, ~held_out).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beginnings that conversations share, when every twenty take their openings from the first of them."""
    convs = prefix_trie.conversations(read(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text"))
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    leader = F.col("conv_id") - F.col("conv_id") % 20
    return prefix_trie.prefix_trie(prefix_trie.share_openings(convs, leader, shared, most=3))


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.search(
        read(spark, tables_dir, "documents", "doc_id", "text"), read(spark, tables_dir, "benchmark", "item_id", "text"), k=20
    )
