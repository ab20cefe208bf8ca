import random

import numpy as np
import pytest

from chargebase.llm import language_profiles as lp

SYLLABLES = {"x1": "ka ro mi te lu".split(), "x2": "sch unt ver öch ab".split(), "x3": "да ли ко мы не".split(), "x4": "漢 字 文 本 語".split()}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_are_identified(spark):
    """Languages, and their words, are made up for the test."""
    rng = random.Random(1)
    rows = [(i, lang := rng.choice([*SYLLABLES]), made_up_text(rng, lang, rng.randrange(4, 60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    profiles = lp.language_profiles(docs.where("doc_id >= 100"))
    found = {r.doc.doc_id: r for r in lp.identify_languages(docs.where("doc_id < 100"), profiles).collect()}
    assert np.mean([found[i].lang_pred == lang for i, lang, _ in rows[:100]]) >= 0.98
    assert all(0 < r.score <= 1 for r in found.values())


def test_odd_texts(spark):
    rows = [("a", None), ("a", ""), ("a", "12 + 3 = 15!"), ("a", "x"), ("a", "x"), (None, "Λόγος"), ("b", "long " * 100_000)]
    docs = spark.createDataFrame(rows, "lang_pred string, text string")
    known = spark.createDataFrame([("en", "the long and the short of it"), ("zz", "?"), (None, "the"), ("fr", None)], "lang string, text string")
    out = lp.identify_languages(docs, lp.language_profiles(known)).collect()
    assert [(r.doc.lang_pred, r.lang_pred) for r in out] == [(a, "und" if k < 3 else "en") for k, (a, _) in enumerate(rows)]
    assert [r.score for r in out[:3]] == [0, 0, 0] and out[3].score == out[4].score and 0.2 < out[6].score <= 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "lang string, text string")
    some = spark.createDataFrame([("en", "words")], "lang string, text string")
    assert lp.identify_languages(none, lp.language_profiles(some)).count() == 0
    assert [r.lang_pred for r in lp.identify_languages(some, lp.language_profiles(none)).collect()] == ["und"]


@pytest.mark.parametrize("limit", [0, 1 << 22])
def test_bundle_is_the_sum_of_bound_vectors(monkeypatch, limit):
    monkeypatch.setattr(lp, "TABLE", limit)
    monkeypatch.setattr(lp, "SEQUENCES", 7)
    texts = ["Ab, cab!", "", "--", "é", "mama  mia", "the quick brown fox"]
    expected = []
    for text in texts:
        letters = [0, *(ord(c) if c.isalpha() else 0 for c in text.lower()), 0]
        letters = [x for k, x in enumerate(letters) if x or not k or letters[k - 1]]
        vectors = [lp.letter_vector(x).astype(int) for x in letters]
        bound = [np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in zip(vectors, vectors[1:], vectors[2:])]
        expected.append(np.sum(bound, axis=0) if bound else np.zeros(lp.DIMENSIONS))
    assert (lp.bundles(texts) == np.array(expected)).all()
    assert (lp.bundles(texts, np.array([1, 0, 0, 1, 0, 1])) == [expected[1] + expected[2] + expected[4], expected[0] + expected[3] + expected[5]]).all()
