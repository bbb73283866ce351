"""Search-log statistics: term counts, top terms, heavy hitters and hit rates.

Terms are the query field exactly as written (no trimming, case folding or Unicode
normalisation). Exact statistics are grouped counts with map-side partial aggregation,
so a term or user that fills a large share of the log is combined within each task
before the shuffle. Top-k reports plan as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagbrew.sources.search_log import parse_search_log, search_terms, search_users, timed_searches


def term_counts(lines: DataFrame) -> DataFrame:
    """Lines per distinct query field; lines without one are left out."""
    return search_terms(lines).groupBy("term").agg(F.count(F.lit(1)).alias("searches"))


def top_terms(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched terms; ties break by term in code-point order."""
    return term_counts(lines).orderBy(F.col("searches").desc(), F.col("term").asc()).limit(k)


def heavy_terms(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Terms making up at least ``share`` of all lines that have a term, with estimated counts.

    One pass: each task keeps a sketch of the most frequent terms, and only sketches are
    shuffled. Estimates are off by less than a twentieth of ``share`` of all lines, so every
    heavy term is returned and a term below nine tenths of ``share`` never is.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, not {share}")
    kept = math.ceil(2 / share)  # at most half as many terms can be heavy
    tracked = math.ceil(70 / share)  # the sketch errs by at most 3.5 lines in this many
    found = search_terms(lines).agg(
        F.expr(f"approx_top_k(term, {kept}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return found.select("total", F.inline("top").alias("term", "searches_estimate")).where(
        F.col("searches_estimate") >= F.col("total") * F.lit(0.95 * share)
    ).select("term", "searches_estimate")


def hit_rate(lines: DataFrame, compare: str = "int") -> DataFrame:
    """Share of lines whose rank equals the click order: hit, total, rate.

    ``compare="int"`` compares the integer values ('03' equals '3'); ``"text"``
    compares the texts. Every line counts in ``total``; a NULL is never a hit.
    """
    parsed = parse_search_log(lines)
    if compare == "int":
        hit = F.col("rank").isNotNull() & (F.col("rank") == F.col("click"))
    elif compare == "text":
        hit = F.col("rank_text").isNotNull() & (F.col("rank_text") == F.col("click_text"))
    else:
        raise ValueError(f"compare must be 'int' or 'text', not {compare!r}")
    return parsed.agg(
        F.count_if(hit).cast("long").alias("hit"),
        F.count(F.lit(1)).alias("total"),
    ).select("hit", "total", F.try_divide(F.col("hit").cast("double"), F.col("total").cast("double")).alias("rate"))


def hits_by_rank(lines: DataFrame) -> DataFrame:
    """Per result rank: lines, hits (click equals rank) and hit rate."""
    parsed = parse_search_log(lines).where(F.col("rank").isNotNull())
    return parsed.groupBy("rank").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("click") == F.col("rank")).cast("long").alias("hits"),
    ).select("rank", "lines", "hits", (F.col("hits") / F.col("lines")).cast("double").alias("hit_rate"))


def user_activity(lines: DataFrame) -> DataFrame:
    """Per searching user id: searches and distinct query terms."""
    return search_users(lines).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("term").alias("distinct_terms"),
    )


def next_terms(lines: DataFrame, top: int = 3, pause_minutes: int = 30) -> DataFrame:
    """Per term, the ``top`` other terms that most users search right after it.

    All lines of a user at one second are one search; the next one is the user's next later
    second, if at most ``pause_minutes`` away. A user counts once per pair of terms; equal counts go by
    the next term. A user's seconds are put in order without the terms, so the list of a crawler is
    never longer than the day.
    """
    found = timed_searches(lines)
    searches = found.groupBy("user_id", "second").agg(F.collect_set("term").alias("terms"))
    times = found.groupBy("user_id").agg(F.sort_array(F.collect_set("second")).alias("seconds"))
    later = F.slice("seconds", 2, F.size("seconds"))
    steps = times.select("user_id", F.inline(F.arrays_zip("seconds", later)).alias("second", "next")).where(
        F.col("next") - F.col("second") <= 60 * pause_minutes
    )
    # Without renamed columns, Spark sees that both joins need the same searches and moves them once.
    users = (
        searches.join(steps, ["user_id", "second"]).alias("now")
        .join(searches.alias("then"), F.expr("now.user_id = then.user_id AND now.next = then.second"))
        .select("now.user_id", F.explode("now.terms").alias("term"), F.col("then.terms").alias("next_terms"))
        .select("user_id", "term", F.explode("next_terms").alias("next_term"))
        .where("term != next_term").distinct()
        .groupBy("term", "next_term").agg(F.count(F.lit(1)).alias("users"))
    )
    best = Window.partitionBy("term").orderBy(F.desc("users"), "next_term")
    return users.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top).select(
        "term", "position", "next_term", "users"
    )
