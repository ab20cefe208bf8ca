import random
import re
from collections import Counter

import pyarrow as pa

from chargebase.llm import collocations as c


def brute(rows):
    """{lang: {phrase: (a, l, r, n, score)}} by counting every phrase of every text."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, c.MAX_WORDS + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, f in counts.items():
        often = {p: n for p, n in f.items() if len(p) > 1 and n >= c.MIN_COUNT}
        for p, a in often.items():
            parts = [q[i : i + len(p)] for q, n in often.items() if len(q) > len(p) and 100 * n >= c.ABSORBED * a for i in range(len(q))]
            if p not in parts:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                out.setdefault(lang, {})[" ".join(p)] = (a, left, right, totals[lang], score)
    return out


def made_up(rng, n):
    """Texts of few words, with set phrases, odd spaces and letters, and repeated rows."""
    words = ["alpha", "Beta", "gámma", "d", "Éa", "x\xa0y", "漢字", "-", "of", "the"]
    bits = ["New York City", "of the", "the the the", "Beta\tgámma", "d  d", ".", "\n", "; ", "\r\n"]
    texts = [" ".join(rng.choice(words if rng.random() < 0.7 else bits) for _ in range(rng.randrange(60))) for _ in range(n)]
    rows = [(rng.choice(["en", "fr", None, ""]), t) for t in texts]
    return rows + rows[:40] + [("en", None), ("fr", ""), ("xx", " ."), ("en", "long " * 5000)]


def test_matches_brute_force(spark, monkeypatch):
    rows = made_up(random.Random(4), 900)
    docs = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, phrase int").repartition(5)
    found = {}
    for r in c.collocations(docs).collect():
        found.setdefault(r.lang, {})[r.phrase] = (r.a, r.l, r.r, r.n, r.score)
    expected = brute(rows)
    assert found == expected and sum(map(len, expected.values())) > 100


def test_index_lists_every_phrase():
    texts = [t for _, t in made_up(random.Random(5), 60)]
    symbols, words = c.numbered_words(pa.array(texts))
    names = [None, *words.to_pylist()]
    expected = {n: Counter() for n in range(1, 5)}
    for text in texts:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text or ""):
            piece = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^ \t]+", piece)]
            for n, f in expected.items():
                f.update(tuple(piece[i : i + n]) for i in range(len(piece) - n + 1))
    for n, (found, count) in enumerate(c.PhraseIndex(symbols, 4).phrases(), 1):
        assert {tuple(names[w] for w in row): k for row, k in zip(found.tolist(), count.tolist())} == expected[n]


def test_empty_tables(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert c.collocations(spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    """Counts as of a corpus of ten trillion words, given in place of texts."""
    big = 10**13 + 7
    rows = [("en", None, 3 * big), ("en", "a", big + 1), ("en", "b", big + 2), ("en", "a b", big)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n long")
    out = c.scored_phrases(counts).collect()
    assert [(r.phrase, r.score) for r in out] == [("a b", 2_000_000 * big // (2 * big + 3))]
