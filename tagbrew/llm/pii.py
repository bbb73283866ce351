"""Removal of personal data, and of terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Other words can
reveal the same person: how strongly is estimated from the corpus. Seeing a term ``t`` next to an
entity ``e`` tells log2(p(e | t) / p(e)) bits about it, and e holds log2(1 / p(e)) bits. A term
that discloses more than a set share of these bits is removed wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagbrew.llm.common import SPACES, let, map_columns, stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: What stands in the text instead of each kind.
GENERAL = {"email": "<email>", "ip": "<ip>", "card": "<card>", "phone": "<phone>", TERM: "<removed>"}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(f"[^{SPACES}]+")
_EDGE = ".,;:!?()[]{}\"'<>"

Span = tuple[int, int, str]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, ``@`` and a dotted domain, found from the ``@`` outwards so that
    long runs without one are passed over once."""
    done, at = 0, text.find("@")
    while at >= 0:
        local = at - done - len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def entities(text: str) -> list[Span]:
    """Spans (start, end, kind) of the four patterns, by start, then in the order of ``KINDS``."""
    found = [(a, b, "email") for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
                found.append((m.start(), m.end(), "ip"))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def term(word: str) -> str:
    """A word as it is compared: lower case, without punctuation around it."""
    return word.strip(_EDGE).lower()


def words_near(text: str, at: int, reach: int, before: bool) -> list[str]:
    """The ``reach`` words that end before, or begin after, a position; looks no further than it must."""
    width = 16 * reach
    while True:
        part = text[max(0, at - width):at] if before else text[at:at + width]
        words = part.split()
        if len(words) > reach or len(part) < width:  # the outermost word may be cut, the others are whole
            return words[-reach:] if before else words[:reach]
        width *= 4


def contexts(text: str, reach: int) -> list[tuple[str, str]]:
    """For every entity its kind and value, and the terms up to ``reach`` words around it."""
    spans, found = entities(text), []
    values = {text[a:b] for a, b, _ in spans}
    for start, end, kind in spans:
        words = words_near(text, start, reach, True) + words_near(text, end, reach, False)
        terms = sorted({term(w) for w in words if w not in values} - {""})
        found.append((f"{kind}:{text[start:end]}", " ".join(terms)))
    return found


def words_around(text: Column, reach: int) -> Column:
    """Every word of a text as (term, around): ``around`` hashes the words up to ``reach`` words around it."""
    def located(words: Column) -> Column:
        def place(word: Column, i: Column) -> Column:
            first = F.greatest(i - reach, F.lit(0))
            around = F.slice(words, first + 1, i + reach + 1 - first)
            return F.struct(word.alias("term"), F.xxhash64(around).alias("around"))
        return F.transform(words, place)

    return let(F.transform(F.split(F.lower(text), f"[{SPACES}]+"), lambda w: F.btrim(w, F.lit(_EDGE))), located)


def revealing_terms(docs: DataFrame, text: str, doc_id: str, reach: int, support: int, share: float) -> DataFrame:
    """``(doc_id, terms)``: the disclosing terms of every document that holds one.

    A pair of entity and term counts once per distinct surrounding, so copies of a text are no
    further evidence, and only pairs with ``support`` surroundings are judged. Texts that hold the
    term away from the entity also count once per distinct surrounding of the term.
    """
    def make():
        def compute(texts):
            return [pa.array([
                [{"entity": e, "around": a} for e, a in contexts(t, reach)] if t else [] for t in texts
            ], pa.list_(pa.struct([("entity", pa.string()), ("around", pa.string())])))]
        return compute

    found = T.ArrayType(T.StructType([T.StructField("entity", T.StringType()), T.StructField("around", T.StringType())]))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    by_text = stored(
        map_columns(texts.drop("doc_id"), ["text"], make, [T.StructField("found", found)], drop=("text",))
        .select("text_hash", F.explode("found").alias("f")).select("text_hash", "f.entity", "f.around").distinct()
    )
    seen = stored(by_text.select("entity", "around").distinct())
    terms = seen.select("entity", F.explode(F.split("around", " ")).alias("term")).where("term != ''")
    often = seen.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= support)
    near = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_near"))
    total = docs.count()

    def disclosed(n_term: str):
        """Bits disclosed by bits held: 1 - log(n_term / n_both) / log(total / n_entity)."""
        held = F.log(F.greatest(F.lit(float(max(total, 2))) / F.col("n_entity"), F.lit(1.0001)))
        return 1 - F.log(F.greatest(F.col(n_term) / F.col("n_both"), F.lit(1.0))) / held

    # a term is at least as frequent in the corpus as next to entities: most fall out here
    pairs = stored(
        terms.join(often, "entity").groupBy("entity", "term", "n_entity").agg(F.count(F.lit(1)).alias("n_both"))
        .where(F.col("n_both") >= support).join(near, "term").where(disclosed("n_near") >= share)
        .select("entity", "term", "n_entity", "n_both")
    )
    holding = stored(
        texts.select("doc_id", "text_hash", F.explode(words_around(F.col("text"), reach)).alias("w"))
        .select("doc_id", "text_hash", "w.term", "w.around").join(pairs.select("term").distinct(), "term", "left_semi")
    )
    # one surrounding for each text and term, from all places of the term
    places = stored(holding.groupBy("text_hash", "term").agg(
        F.xxhash64(F.sort_array(F.collect_set("around"))).alias("around")
    ))
    anywhere = places.select("term", "around").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n_anywhere"))
    beside = (
        by_text.select("text_hash", "entity", F.explode(F.split("around", " ")).alias("term"))
        .join(pairs.select("entity", "term"), ["entity", "term"], "left_semi").join(places, ["text_hash", "term"])
        .select("entity", "term", "around").distinct().groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_beside"))
    )
    revealing = (
        pairs.join(anywhere, "term").join(beside, ["entity", "term"], "left")
        .withColumn("n_term", F.col("n_both") + F.col("n_anywhere") - F.coalesce("n_beside", F.lit(0)))
        .where(disclosed("n_term") >= share).select("term").distinct()
    )
    return stored(holding.join(revealing, "term", "left_semi").groupBy("doc_id").agg(F.collect_set("term").alias("terms")))


def spans_of(text: str, terms: list[str] | None) -> list[Span]:
    """All spans: the entities, and disclosing terms that do not overlap one."""
    found = entities(text)
    if terms:
        listed, taken = set(terms), [(a, b) for a, b, _ in found]
        for m in _WORD.finditer(text):
            if term(m[0]) in listed:
                start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGE))
                end = m.end() - (len(m[0]) - len(m[0].rstrip(_EDGE)))
                if not any(a < end and start < b for a, b in taken):
                    found.append((start, end, TERM))
        found.sort(key=lambda s: (s[0], (*KINDS, TERM).index(s[2])))
    return found


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span generalised to its kind; of overlapping spans the first stands."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += text[done:start], GENERAL[kind]
        done = max(done, end)
    return "".join(parts) + text[done:]


def sanitise(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", reach: int = 6, support: int = 5,
             share: float = 0.9, keep_text: bool = True) -> DataFrame:
    """Append ``pii``, the spans found in every whole text, and ``clean_text``, the text without them.

    ``pii`` is an array of (start, end, kind) in code points, end exclusive. NULL stays NULL in
    ``clean_text`` and has no spans. Terms are those that disclose at least ``share`` of an
    entity's information, judged from at least ``support`` surroundings of ``reach`` words.
    """
    revealing = revealing_terms(docs, text, doc_id, reach, support, share).select(
        F.col("doc_id").alias("_doc"), F.col("terms").alias("_terms")
    )
    joined = docs.join(revealing, docs[doc_id].eqNullSafe(F.col("_doc")), "left").drop("_doc")
    span = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]

    def make():
        def compute(texts, terms):
            spans = [spans_of(t, listed) if t else [] for t, listed in zip(texts, terms)]
            return [
                pa.array([[dict(zip(("start", "end", "kind"), s)) for s in x] for x in spans], pa.list_(pa.struct(span))),
                pa.array([t and masked(t, x) for t, x in zip(texts, spans)], pa.string()),
            ]
        return compute

    fields = [
        T.StructField("pii", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType()),
        ]))),
        T.StructField("clean_text", T.StringType()),
    ]
    return map_columns(joined, [text, "_terms"], make, fields, drop=("_terms",) if keep_text else ("_terms", text))
