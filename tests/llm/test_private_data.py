"""All personal data here is made up for the tests."""

import re
import time

from chargebase.llm.private_data import CONTEXT_CHARS, KINDS, context, find_private_data, identifiers, mask_private_data, passes_luhn

TEXTS = [
    None, "", "write to jo.doe+x@mail.example.com, not @a.b@c.d or x@y", "a@b.c@d.e f@g..h i@j-k.l-m",
    "1.2.3.4 256.1.1.1 01.002.3.004 9.9.9.9.9 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+36 30 123-4567 +1 (437) 555-0689. +12 +123456789012345678", "é😀 +44 20 7946 0958 é a@b.co", "9" * 5000, "a" * 50_000,
]


def plain(text):
    """The same rules as plain patterns, without care for long texts."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda s: all(int(x) <= 255 for x in s.split("."))),
        (r"[0-9](?:[ -]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_identifiers_match_plain_patterns():
    for text in TEXTS:
        assert [s[:3] for s in identifiers(text or "")] == plain((text or "")[:6000] if text == "a" * 50_000 else text or "")


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_words_near_many_values():
    """The same as by comparing each word with each value, and quick for a text full of addresses."""
    some = "mail jo@b.example.com or ann@c.example.com, 1.2.3.4, then +36 30 123-4567 soon. " * 8 + "far away " * 9 + "x@y.example.com end"
    spans = identifiers(some)
    words = [m for m in re.finditer(r"[^\W\d_]{3,}", some) if not any(s < m.end() and m.start() < e for s, _, e, _ in spans)]
    near = [(f"{KINDS[k]}:{v}", m[0]) for s, k, e, v in spans for m in words if s - CONTEXT_CHARS <= m.end() <= s or e <= m.start() < e + CONTEXT_CHARS]
    assert context(some, spans) == near
    many = " ".join(f"write to u{i}@mail.example.com" for i in range(100_000))
    started = time.monotonic()
    assert len(context(many, identifiers(many))) > 200_000 and time.monotonic() - started < 30


def documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    rows += [(100 + i, f"plain words number {i} about the garden and the river", "x") for i in range(60)]
    # one rare name always stands beside one address, common words stand everywhere
    rows += [(200 + i, f"letter {i} about the garden: Quillfeather, q.f@mail.example.com and more", "x") for i in range(3)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_rare_companions_of_a_value_are_found(spark):
    found = find_private_data(documents(spark)).collect()
    for r in found:
        terms = {r.doc.text[s.start : s.end] for s in r.spans if s.kind == KINDS.index("term")}
        if r.doc.doc_id >= 200:
            assert "Quillfeather" in terms and not terms & {"the", "garden", "about"}
        else:
            assert not terms


def test_revealing_words_are_found_far_from_the_value(spark):
    far = "and the river ran on " * 10
    rows = [(300, f"Quillfeather {far} Quillfeather, q.f@mail.example.com", "x"), (301, f"{far} by quillfeather", "x")]
    docs = documents(spark).union(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    out = {r.doc_id: r.text for r in mask_private_data(docs).collect()}
    assert out[300] == f"[term] {far} [term], [email]" and out[301] == f"{far} by [term]"


def test_masked_text(spark):
    out = {r.doc_id: r.text for r in mask_private_data(documents(spark)).collect()}
    assert out[0] is None and out[1] == "" and out[100].startswith("plain words")
    assert out[2] == "write to [email], not @[email] or x@y"
    assert out[7] == "é😀 [phone] é [email]"
    assert "Quillfeather" not in out[200] and "[email]" in out[200]


def test_empty_table(spark):
    assert find_private_data(documents(spark).limit(0)).count() == 0
