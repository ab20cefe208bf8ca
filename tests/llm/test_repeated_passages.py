import random

import pytest

from chargebase.llm import repeated_passages
from chargebase.llm.repeated_passages import LENGTH, remove_repeated_passages


def brute(texts):
    """Per doc_id: the bytes that stay and the number of removed runs."""
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - LENGTH + 1):
            string = data[s : s + LENGTH]
            if string in seen:
                gone[s : s + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), runs)
    return out


def sample_texts(rng):
    """Made-up texts: shared passages of many lengths at many places, copies, loops and odd bytes."""
    letters = lambda n: "".join(rng.choice("abcdefgh é漢") for _ in range(n))
    passages = [letters(n) for n in (60, 95, 100, 101, 140, 400, 1500)]
    texts = {i: "".join(rng.choice([letters(rng.randrange(150)), rng.choice(passages)]) for _ in range(6)) for i in range(0, 120, 2)}
    texts |= {-5: texts[6], 201: texts[8][10:], 203: "a" * 700, 204: "a" * 300, 205: "ab" * 200, 206: None, 207: "", 208: "\0" * 250, 209: "x" * 99}
    return texts | {300 + i: passages[6][i : i + 130] for i in range(0, 1300, 90)}


@pytest.mark.parametrize("most", [5_000, 3, 1])
def test_matches_brute_force(spark, monkeypatch, most):
    """Also where anchors count as very common after a few places."""
    monkeypatch.setattr(repeated_passages, "PLACES", most)
    texts = sample_texts(random.Random(2))
    rows = [(i, t, 0) for i, t in texts.items()]
    random.Random(3).shuffle(rows)
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, anchor int")).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in out} == brute(texts)


def test_repeated_rows_are_one_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=400))
    rows = [(4, text), (4, text), (None, text), (9, "short")]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, bytes(r.kept).decode()) for r in out} == {(4, text), (None, ""), (9, "short")} and len(out) == 4


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
