"""Personal data: patterns against plain regular expressions, terms on a made-up corpus."""

import hashlib
import re

from tagbrew.llm import jobs, pii
from tagbrew.llm.common import read

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
#: All made up, with well-known test numbers.
TEXTS = [
    "write to a.b@x.org, or c@d.e.f@g.hi @no.where a@b", "a@b.com_x@y.org a@@b.c %@-.-", "10.0.0.256 010.1.2.3 1.2.3.4.5.6.7.8 9.9.9",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 or 378282246310005", "+1 (415) 555-0100, +12 34, +49 30 1234567 89 end", "1" * 9000, "é +44 20 7946 0958",
]


def test_patterns(spark, small):
    texts = TEXTS + [r.text for r in read(spark, small, "documents", "text").collect()]
    for text in texts:
        found = pii.entities(text)
        assert [s[:2] for s in found if s[2] == "email"] == [m.span() for m in EMAIL.finditer(text)]
        if text != TEXTS[5]:
            ips = [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
            assert [s[:2] for s in found if s[2] == "ip"] == ips
    assert [TEXTS[3][a:b] for a, b, _ in pii.entities(TEXTS[3])] == ["4111 1111 1111 1111", "378282246310005"]
    assert pii.entities("4111 1111 1111 1111 378282246310005") == []  # one run of digits, too long for a card
    assert [TEXTS[4][a:b] for a, b, _ in pii.entities(TEXTS[4])] == ["+1 (415) 555-0100", "+49 30 1234567 89"]


def test_words_near_are_whole():
    text = " ".join(["x" * n for n in (1, 900, 3, 4, 2000, 6, 7)])
    words = text.split()
    for k in range(len(words)):
        at = sum(len(w) + 1 for w in words[:k])
        for reach in (1, 2, 6, 9):
            assert pii.words_near(text, at, reach, True) == words[max(0, k - reach):k]
            assert pii.words_near(text, at, reach, False) == words[k:k + reach]


def test_every_kind_of_span_against_plain_expressions(spark, small):
    """Cards and phones too, and the digests and spans that the job lists."""
    def plain(text):
        found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)]
        found += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            doubled = sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])
            found += [(m.start(), m.end(), "card")] * (12 <= len(digits) <= 19 and doubled % 10 == 0)
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            found += [(m.start(), m.end(), "phone")] * (9 <= len(re.findall("[0-9]", m[0])) <= 15)
        return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[2])))

    texts = {r.doc_id: r.text or "" for r in read(spark, small, "documents", "doc_id", "text").collect()}
    for row in jobs.find_personal_data(spark, small).collect():
        spans = plain(texts[row.doc_id])
        listed = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == [s for s in listed.split(",") if s]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[2] == k for s in spans) for k in pii.KINDS)


def test_revealing_terms_are_removed(spark):
    """A nickname stands only next to one address; a greeting stands next to many."""
    fill = ["red", "blue", "green", "grey", "pink", "black", "white", "brown"]
    rows = [(i, f"{c} dear Zorro: mail z@example.org {c} today") for i, c in enumerate(fill)]
    rows += [(100 + i, f"dear friend{i} mail f{i}@example.org today {i}") for i in range(60)]
    rows += [(200, "only Zorro, nothing else"), (201, "dear all"), (202, None), (203, "")]
    out = {r.doc_id: r for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[200].clean_text == "only <removed>, nothing else" and [s.kind for s in out[200].pii] == ["term"]
    assert out[201].clean_text == "dear all" and out[202].clean_text is None and out[203].clean_text == ""
    assert out[0].clean_text == "red dear <removed>: mail <email> red today"
    assert out[100].clean_text == "dear friend0 mail <email> today 0"


def test_copies_do_not_hide_revealing_terms(spark):
    """Made-up texts: one that names the nickname exists many times, also with another end, and so
    does one that names it without the address."""
    fill = ["red", "blue", "green", "grey", "pink", "black", "white", "brown"]
    texts = [f"{c} dear Zorro: mail z@example.org {c} today" for c in fill]
    texts += [texts[0]] * 20 + [f"{texts[0]} and then some more words until here {i}" for i in range(20)]
    texts += [f"only Zorro, nothing else than these few words {i}" for i in range(20)]
    texts += [f"dear friend{i} mail f{i}@example.org today {i}" for i in range(60)]
    out = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert not [r.clean_text for r in out if "Zorro" in r.clean_text]
    assert all("dear" in r.clean_text for r in out if "<email>" in r.clean_text)


def test_odd_rows_and_documents(spark, odd_docs, small):
    assert pii.sanitise(odd_docs).count() == odd_docs.count()
    assert pii.sanitise(odd_docs.limit(0)).count() == 0
    texts = {r.doc_id: r.text for r in read(spark, small, "documents", "doc_id", "text").collect()}
    for row in jobs.find_personal_data(spark, small).collect():
        assert row.n_email == sum(1 for _ in EMAIL.finditer(texts[row.doc_id]))
