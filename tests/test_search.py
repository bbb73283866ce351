"""Search-log parsing and statistics on made-up log lines (invented for the test)."""

from __future__ import annotations

from tagbrew.operators import search_stats as S
from tagbrew.sources.search_log import parse_search_log


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


def test_text_and_integer_hit_rates_differ(spark):
    lines = _lines(spark, [
        "00:00:01\tu1\t[latte]\t1 1\turl", "00:00:02\tu1\t[latte]\t01 1\turl",
        "00:00:03\tu2\t[Latte]\t2 1\turl", "00:00:04\tu2\t[tea]",
    ])
    text = S.hit_rate(lines, "text").first()
    ints = S.hit_rate(lines, "int").first()
    assert (text.hit, text.total, text.rate) == (1, 4, 0.25)
    assert (ints.hit, ints.total, ints.rate) == (2, 4, 0.5)


def test_hit_rate_on_empty_log_is_null(spark):
    r = S.hit_rate(_lines(spark, []), "int").first()
    assert (r.hit, r.total, r.rate) == (0, 0, None)


def test_parse_malformed_lines_never_fail(spark):
    rows = parse_search_log(_lines(spark, [
        "a\tb", "a\tb\t[]\t- -\tu", "a\tb\t[x]\t3", "a\tb\t[x]\t03 4 5", "a\tb\t[x]\t99999999999 1",
    ])).collect()
    assert rows[0].term is None and rows[0].rank_text is None
    assert rows[1].term == "[]" and (rows[1].rank_text, rows[1].rank) == ("-", None)
    assert (rows[2].rank, rows[2].click_text, rows[2].click) == (3, None, None)
    assert (rows[3].rank, rows[3].click_text, rows[3].click) == (3, "4 5", None)
    assert rows[4].rank is None and rows[4].click == 1


def test_terms_are_exact_and_top_k_breaks_ties_by_term(spark):
    values = ["t\tu\t[b]\t1 1"] * 2 + ["t\tu\t[a]\t1 1"] * 2 + ["t\tu\t[ a ]\t1 1", "t\tu\t[A]\t1 1", "t\tu"]
    counts = {r.term: r.searches for r in S.term_counts(_lines(spark, values)).collect()}
    assert counts == {"[b]": 2, "[a]": 2, "[ a ]": 1, "[A]": 1}
    top = [(r.term, r.searches) for r in S.top_terms(_lines(spark, values), k=3).collect()]
    assert top == [("[a]", 2), ("[b]", 2), ("[ a ]", 1)]


def test_heavy_terms_and_user_activity(spark):
    values = ["t\tcrawler\t[x]\t1 1"] * 98 + ["t\tu\t[y]\t1 1", "t\tu\t[z]\t1 1", "short"]
    heavy = {r.term for r in S.heavy_terms(_lines(spark, values), share=0.01).collect()}
    assert heavy == {"[x]", "[y]", "[z]"}
    heavy = {r.term for r in S.heavy_terms(_lines(spark, values), share=0.05).collect()}
    assert heavy == {"[x]"}
    users = {r.user_id: (r.searches, r.distinct_terms) for r in S.user_activity(_lines(spark, values)).collect()}
    assert users == {"crawler": (98, 1), "u": (2, 2)}


def test_text_log_reads_like_the_stored_table(spark, tmp_path):
    from tagbrew.sources.search_log import read_search_log
    from tagbrew.sources.tables import table_path
    from tests.conftest import rows_of, tables_dir

    stored = read_search_log(spark, table_path(tables_dir("odd"), "search_log"))
    text_dir = str(tmp_path / "log")
    stored.write.text(text_dir)
    text = read_search_log(spark, text_dir)
    assert rows_of(S.term_counts(text)) == rows_of(S.term_counts(stored))
    assert rows_of(S.hit_rate(text)) == rows_of(S.hit_rate(stored))
