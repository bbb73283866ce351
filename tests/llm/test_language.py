"""Cross-parsing: the automaton by brute force, the prediction by held-out accuracy."""

import numpy as np

from tagbrew.llm import jobs, language
from tagbrew.llm.common import read


def test_automaton_knows_exactly_the_substrings():
    s = np.random.default_rng(3).integers(0, 3, 60)
    table = language.suffix_automaton(s, 3)
    inside = {tuple(s[i:j]) for i in range(60) for j in range(i + 1, min(60, i + 5) + 1)}

    def accepts(word):
        state = 0
        for c in word:
            state = table[state, c]
            if state < 0:
                return False
        return True

    words = [w for n in (1, 2, 3, 4, 5) for w in np.ndindex(*(3,) * n)]
    assert all(accepts(w) == (w in inside) for w in words)


def test_fewest_phrases_win():
    parser = language.CrossParser((("aa", "the cat sat on the mat"), ("bb", "le chat est sur la table")))
    langs, scores = parser.predict(["the mat sat", "LE CHAT!!", None, "", "12 ...", "q"])
    assert langs[:2] == ["aa", "bb"] and langs[2:5] == ["und"] * 3 and langs[5] in ("aa", "bb")
    assert all(0 <= s <= 1 for s in scores) and scores[2] == 0


def test_held_out_accuracy(spark, small):
    held = jobs.identify_languages(spark, small).where("held_out").join(read(spark, small, "documents", "doc_id", "lang"), "doc_id")
    rows = held.where("lang IS NOT NULL").collect()
    assert len(rows) > 20 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_odd_rows(spark, odd_docs):
    rows = language.identify(odd_docs, {"en": "two words it is same line"}).collect()
    assert len(rows) == odd_docs.count() and {r.lang_pred for r in rows} == {"en", "und"}
    assert {r.lang_pred for r in language.identify(odd_docs, {}).collect()} == {"und"}
    labelled = odd_docs.withColumn("lang", odd_docs["source"])
    assert language.sample_texts(labelled.limit(0)) == {} and list(language.sample_texts(labelled)) == ["h"]
