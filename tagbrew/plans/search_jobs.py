"""Search-log jobs over the stored log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagbrew.operators import search_stats as S
from tagbrew.sources.search_log import parse_search_log, read_search_log
from tagbrew.sources.tables import table_path


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_search_log(spark, table_path(tables_dir, "search_log"))


def search_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw search log lines as typed fields: term, rank and click texts, and their integers."""
    return parse_search_log(_lines(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per distinct query field."""
    return S.term_counts(_lines(spark, tables_dir))


def search_log_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most searched query fields."""
    return S.top_terms(_lines(spark, tables_dir), k=10)


def search_log_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lines whose rank equals the click order, as integers."""
    return S.hit_rate(_lines(spark, tables_dir), compare="int")


def search_log_hit_rate_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lines whose rank text equals the click text."""
    return S.hit_rate(_lines(spark, tables_dir), compare="text")


def search_hits_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result rank: lines, hits and hit rate."""
    return S.hits_by_rank(_lines(spark, tables_dir))


def search_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per searching user: searches and distinct query terms, to spot crawlers."""
    return S.user_activity(_lines(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms making up at least 1% of searches, with estimated counts."""
    return S.heavy_terms(_lines(spark, tables_dir), share=0.01)


def search_next_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every term, the three that most users search right after it."""
    return S.next_terms(_lines(spark, tables_dir))
