import hashlib

import xxhash
from pyspark.sql import functions as F

from chargebase.llm.syncmers import KMER, anchors, compare_with_edits, fingerprint, likeness

TEXTS = {
    9: "alpha beta gamma", 8: None, 7: "", 6: "é😀" * 10, 5: "x", 4: " ".join(f"w{i * i % 511}" for i in range(3000)),
    3: " ".join(f"v{i}" for i in range(90)), 2: "x", -4: " ".join(f"w{i * i % 511}" for i in range(2990)),
}


def test_edited_copies_and_likeness(spark):
    rows = [(i, t, "y") for i, t in TEXTS.items()] + [(5, "x", "y"), (None, "lone text here", "y")]
    out = compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string, head string")).collect()
    assert len(out) == len(rows)
    ids = sorted(TEXTS, reverse=True)
    text = {i: t or "" for i, t in TEXTS.items()}
    by_text = {}
    for r in out:
        if r.doc_id is None:
            assert r.near_next is None and 0 <= r.near_edited <= 1
            continue
        own, following = text[r.doc_id], text[ids[(ids.index(r.doc_id) + 1) % len(ids)]]
        cut = len(own) // 3
        edited = own[: len(own) - cut] + following[:cut]
        assert r.n_chars == len(own) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(own, r.fingerprint) == r.fingerprint
        assert (r.near_edited == 1) == (own == edited) and 0 <= r.near_next <= 1
    assert len(set(by_text.values())) == len(by_text)
    assert {r.doc_id: r.near_next for r in out}[4] == 0


def test_anchors_do_not_depend_on_what_surrounds_a_passage(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(passage,), ("some words before it " + passage + " and after",)]
    alone, inside = [{(a["word"], a["hash"]) for a in r[0]} for r in spark.createDataFrame(rows, "text string").select(anchors(F.col("text"))).collect()]
    inner = {(w, h) for w, h in alone if 0 <= w <= 50 - KMER}
    assert len(inner) > 10 and {(w + 4, h) for w, h in inner} <= inside


def test_anchors_are_runs_with_the_smallest_word_at_an_edge(spark):
    text = " ".join(f"q{i * i % 97}" for i in range(400))
    hashes = [xxhash.xxh64_intdigest(w, seed=42) for w in text.split()]
    hashes = [h - (h >> 63 << 64) for h in hashes]
    expected = [i for i in range(len(hashes) - KMER + 1) if min(hashes[i : i + KMER]) in (hashes[i], hashes[i + KMER - 1])]
    found = spark.createDataFrame([(text,)], "text string").select(anchors(F.col("text"))).first()[0]
    assert [a["word"] for a in found if 0 <= a["word"] <= len(hashes) - KMER] == expected


def test_a_passage_of_sixty_words_links_long_texts(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    long = [" ".join(f"{side}{i}" for i in range(20000)) for side in "abc"]
    texts = [(long[0] + " " + passage, passage + " " + long[1], long[2])]
    first, second, third = (fingerprint(F.col(c)) for c in "abc")
    near, apart = spark.createDataFrame(texts, "a string, b string, c string").select(likeness(first, second), likeness(first, third)).first()
    assert near > 10 / 20000 and apart < 3 / 20000


def test_empty_table(spark):
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
