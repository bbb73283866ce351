"""Quality rules per document and per host.

Rules look at one document each. Their failures are also counted per host; a host's failure
rate is shrunk towards the rate of all hosts by a beta prior fitted to the hosts themselves,
so a host with few documents is judged by its data only as far as the data carry. Documents
of hosts that fail too often are dropped along with those that fail a rule themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagbrew.llm.common import SPACES, let, stored

WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@dataclass(frozen=True)
class Rules:
    """Limits of the rules. A document fails a rule when it is beyond the limit."""

    min_words: int = 10
    max_repeat_percent: int = 20      # words inside repeated five-word windows
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    min_word_length: float = 2.0      # mean code points per word
    max_word_length: float = 12.0
    max_host_rate: float = 0.5        # shrunken share of a host's documents that fail a rule


def _repeat_words(words: Column) -> Column:
    """Number of words that lie in a five-word window found twice or more in ``words``."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda x, k: (
            F.coalesce(x.h == F.get(pairs, k + 1).h, F.lit(False))
            | F.coalesce((k > 0) & (x.h == F.get(pairs, F.greatest(k - 1, F.lit(0))).h), F.lit(False))
        ))
        return let(F.sort_array(F.transform(twice, lambda x: x.i)), covered)

    def counted(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), let(ordered, repeated)
        ).otherwise(F.lit(0).cast("long"))

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))))
    windows = F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return let(windows, counted)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append the measures of every whole text (NULL counts as empty).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    line) and ``n_repeat_words`` (words in five-word windows found twice or more).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words"),
    ))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    kept = [c for c in docs.columns if c.lower() not in (*MEASURES, "_w", "_l")]
    found = docs.select(
        *kept, of_words.alias("_w"), of_lines.alias("_l"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    return found.select(*kept, *(
        F.col(m if m == "n_symbols" else f"{'_l' if 'lines' in m else '_w'}.{m}").alias(m) for m in MEASURES
    ))


def failures(rules: Rules = Rules()) -> dict[str, Column]:
    """Each rule as a boolean over the measures, true where a document fails it."""
    n = F.col("n_words")
    return {
        "few_words": n < rules.min_words,
        "repetition": 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n,
        "symbols": 100 * F.col("n_symbols") > rules.max_symbols_per_100_words * n,
        "repeated_lines": 100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(rules.min_word_length * n, rules.max_word_length * n),
    }


def host_rates(judged: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the rate over all documents. Its strength follows from how much the
    hosts' rates differ beyond what chance makes of small hosts (method of moments). Hosts that
    differ by chance alone give the strongest prior.
    """
    hosts = stored(judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("failed").cast("long")).alias("host_failed")
    ))
    rate = F.col("host_failed") / F.col("host_docs")
    whole = hosts.agg(
        F.coalesce(F.sum("host_failed") / F.sum("host_docs"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("variance"),
        F.coalesce(F.avg(1 / F.col("host_docs")), F.lit(0.0)).alias("chance"),
    ).first()
    spread = whole["mean"] * (1 - whole["mean"])
    variance = whole["variance"] - spread * whole["chance"]
    strength = min(1e6, max(1.0, spread / variance - 1)) if variance > 0 else 1e6
    return hosts.withColumn(
        "host_rate", (F.col("host_failed") + strength * whole["mean"]) / (F.col("host_docs") + strength)
    )


def judge(docs: DataFrame, text: str = "text", host: str = "source", rules: Rules = Rules(), keep_text: bool = True) -> DataFrame:
    """Append measures, ``base_failed``, ``host_rate`` and ``kept`` to every document.

    ``base_failed``: fewer than ``min_words`` words or too much repetition. ``kept`` is false
    for documents that fail any rule and for all documents of a host whose shrunken failure
    rate is above ``max_host_rate``. A NULL host has no rate; such documents are judged by
    their own failures. Repeated rows and ids are judged row by row. An empty table gives an
    empty result.
    """
    failed = failures(rules)
    names = ("failed", "base_failed", "host_docs", "host_failed", "host_rate", "kept")
    measured = measure(docs.drop(*(c for c in docs.columns if c.lower() in names)), text)
    if not keep_text:
        measured = measured.drop(text)
    any_failed = F.lit(False)
    for rule in failed.values():
        any_failed = any_failed | rule
    judged = stored(measured.withColumn("failed", any_failed))
    rates = host_rates(judged, host).select(F.col(host).alias("_host"), "host_rate")
    return (
        judged.join(rates, F.col(host) == F.col("_host"), "left").drop("_host")
        .withColumn("base_failed", failed["few_words"] | failed["repetition"])
        .withColumn("kept", ~F.col("failed") & (F.coalesce(F.col("host_rate"), F.lit(0.0)) <= rules.max_host_rate))
        .drop("failed")
    )
