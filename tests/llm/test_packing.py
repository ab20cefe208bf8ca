import collections
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from chargebase.llm.packing import SEQUENCE_TOKENS, _token_ids, _WordIds, hilbert_key, pack_documents

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR")


@pytest.mark.parametrize("bits, dimensions", [(3, 2), (3, 3), (2, 4)])
def test_steps_on_the_curve_lead_to_adjacent_cells(bits, dimensions):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    key = hilbert_key(cells, bits)
    assert sorted(key) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def documents(spark):
    """Made-up documents in two vocabularies, with odd white space, special names and long texts."""
    texts = [
        None, "", " ", "a  b   c", "a \n b\n \nc ", "x\t y", "don't 'tis we'll.", "²3 ½, Ⅷ! naïve漢字 😀", "foo<|endoftext|>, bar <|endoftext|>",
        "WORD!! word*** a_b __c__", "long " * 5000, "x" * 3000,
    ]
    texts += [" ".join(f"{'red' if i % 2 else 'sea'}{(i * k) % 50}" for k in range(60)) for i in range(80)]
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 3)], "doc_id long, text string, start long")


@pytest.mark.skipif(not TOKENIZER_DIR, reason="TOKENIZER_DIR is not set")
def test_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"))
    docs = documents(spark)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_documents(docs).collect():
        pieces[r.doc.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length, r.doc.doc_id))
    for r in docs.distinct().collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        got = sorted(pieces[r.doc_id])
        assert sum((x for _, x in got), []) == ids * (2 if r.doc_id == 3 else 1)
    for rows in sequences.values():
        at = 0
        for offset, length, _ in sorted(rows):
            assert offset == at
            at += length
        assert at == SEQUENCE_TOKENS or at & (at - 1) == 0
    # documents of one vocabulary lie together
    order = [d % 2 for _, rows in sorted(sequences.items()) for _, _, d in sorted(rows) if d >= 12]
    assert sum(a != b for a, b in zip(order, order[1:])) < 12


@pytest.mark.skipif(not TOKENIZER_DIR, reason="TOKENIZER_DIR is not set")
def test_empty_table(spark):
    assert pack_documents(documents(spark).limit(0)).count() == 0


@pytest.mark.skipif(not TOKENIZER_DIR, reason="TOKENIZER_DIR is not set")
def test_token_ids_are_the_tokenizers_own():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"))
    tokenizer.add_special_tokens(["<|im_start|>"])
    # made-up texts of parts that tokenizers treat in different ways, white space above all
    parts = [" "] * 6 + list("ab\n\n\t\r\x0b\x1c.,'|<>_-19éß漢😀¿—\u0301\x85\xa0\u2003\u2028\u3000") + ["Foo", "'s", "\n\n<|endoftext|>", "<|im_start|>"]
    draw = random.Random(3)
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(20_000)), None]
    known = _WordIds(tokenizer.to_str().encode())
    for some in (texts, [None], [" "]):
        ids, at = _token_ids(pa.array(some, pa.string()), known)
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in some]
        assert [x.tolist() for x in np.split(ids, at[1:-1])] == expected


@pytest.mark.skipif(not TOKENIZER_DIR, reason="TOKENIZER_DIR is not set")
def test_marks_and_line_breaks_make_no_new_words():
    class Counting(_WordIds):
        def encode(self, text):
            encoded.append(text)
            return super().encode(text)

        def encode_letters(self, text):
            encoded.append(text)
            return super().encode_letters(text)

    encoded = []
    with open(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"), "rb") as file:
        known = Counting(file.read())
    for text in ["a sea, a sea. a sea!\na red sea?!", "a red, red. red?!\na sea"]:
        _token_ids(pa.array([text]), known)
    assert sorted(encoded) == sorted(["a", "a", " a", " sea", " red", ",", ".", "!", "?!", "\n"])
