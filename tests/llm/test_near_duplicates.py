import collections
import random

import numpy as np

from chargebase.llm.components import connected_components
from chargebase.llm.near_duplicates import bag_min_hash, drop_near_duplicates, near_duplicate_groups


def bag(text):
    words = (text or "").split()
    return collections.Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a, b):
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def brute_groups(texts):
    bags = {i: bag(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if j < i and group[i] != group[j] and similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def sample_texts(rng):
    """Made-up texts: unrelated ones, copies, near copies, chains, repeated phrases, a shared passage."""
    word = lambda: f"w{rng.randrange(5000)}"
    texts, passage = {}, [word() for _ in range(40)]
    for i in range(0, 60, 3):
        words = [word() for _ in range(rng.choice([3, 30, 90, 300]))]
        texts[i] = " ".join(words)
        texts[i + 1] = texts[i] if i % 2 else " ".join(words[:-1] + ["end"])
        texts[i + 2] = " ".join(words + words[: len(words) // 8])
    for i in range(60, 90):
        texts[i] = " ".join(passage + [word() for _ in range(20)])
    chain = [word() for _ in range(200)]
    for i in range(90, 110):
        chain = chain[5:] + [word() for _ in range(5)]
        texts[i] = " ".join(chain)
    return texts | {110: None, 111: "", 112: " \n", 113: "one", 114: "one ", 115: "spam " * 900, 116: "spam " * 800, 117: "spam " * 300}


def test_groups_match_brute_force(spark):
    texts = sample_texts(random.Random(5))
    rows = [(i, t, "other") for i, t in texts.items()]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, bucket string")).collect()
    assert {r.doc_id: r.group_id for r in found} == brute_groups(texts)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (7, "other words")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 3, 7]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_agree_as_weighted_jaccard():
    rng = np.random.default_rng(3)
    element = np.arange(1, 41, dtype=np.uint64)
    a, b = rng.integers(1, 12, 40), rng.integers(1, 12, 40)
    slots = 20_000
    both = bag_min_hash(np.repeat([0, 1], 40), np.tile(element, 2), np.concatenate([a, b]), 2, slots)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((both[0] == both[1]).mean() - expected) < 0.015


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 200), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}
