"""Personal data: direct identifiers by pattern, and the terms that give them away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A word that the
corpus keeps showing beside one of these values and hardly anywhere else, such as a name, reveals
the value even where the value itself is masked. How much it reveals is the pointwise mutual
information of word and value as a share of the value's own information: 1 means that the word
alone determines the value. Words above a threshold are generalised too, wherever they stand, as
they point to the value in any text.

Texts are scanned where they lie, first for values and the words around them, then for all places
of the revealing words. Only these few words, and word counts added up per task, are shuffled."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargebase.llm.arrow_text import text_slices
from chargebase.llm.corpus_words import document_frequencies
from chargebase.llm.spans import Taken
from chargebase.session import stored

KINDS = ("email", "ip", "card", "phone", "term")
#: Words within this many characters of a value are its context.
CONTEXT_CHARS = 60
#: Share of a value's information that a word may give away.
MAX_DISCLOSURE = 0.9
#: The second scan knows the revealing words by one bit each, in blocks of so many bits. What
#: shares a bit with them by chance is dropped by a join.
FILTER_BITS = 1 << 26
BLOCK_BITS = 1 << 15
#: A word must stand beside the value in this many different texts. Two may do so by chance, such as two
#: leaflets of one shop.
MIN_TEXTS = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")

Span = tuple[int, int, int, str]


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    # from each @ to the left, so that long runs of letters without one cost nothing
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, 0, free, text[start:free].lower()


def identifiers(text: str) -> list[Span]:
    """(start, number of its kind, end, normalised value) of each identifier, in order. Matches of
    one kind don't overlap, those of two kinds may."""
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.groups()):
            found.append((m.start(), 1, m.end(), m[0]))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end(), digits))
    if "+" in text:
        for m in _PHONE.finditer(text):
            digits = _digits(m[0])
            if 9 <= len(digits) <= 15:
                found.append((m.start(), 3, m.end(), "+" + digits))
    return sorted(found)


def context(text: str, spans: list[Span]) -> list[tuple[str, str]]:
    """(value, word) for the words around each value, except parts of other values."""
    near, taken = [], Taken((s, e) for s, _, e, _ in spans)
    for start, kind, end, value in spans:
        low = max(0, start - CONTEXT_CHARS)
        while low and text[low - 1].isalpha():
            low -= 1
        for m in chain(_TERM.finditer(text, low, start), _TERM.finditer(text, end)):
            if m.start() >= end + CONTEXT_CHARS:
                break
            if not taken.meets(*m.span()):
                near.append((f"{KINDS[kind]}:{value}", m[0].lower()))
    return near


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    near = pa.list_(pa.struct([("value", pa.string()), ("term", pa.string())]))
    for batch in batches:
        for part in text_slices(batch):
            found = [context(t, identifiers(t)) for t in (t or "" for t in part["text"].to_pylist())]
            yield pa.record_batch([part["copy_key"], pa.array([[dict(zip(("value", "term"), c)) for c in x] for x in found], near)], ["copy_key", "near"])


def term_filter(terms: DataFrame) -> dict[int, bytes]:
    """Blocks of bits, of which one is set for each ``term``."""
    bit = F.crc32(F.encode("term", "utf-8")) % FILTER_BITS
    blocks = terms.select(F.floor(bit / BLOCK_BITS).alias("block"), (bit % BLOCK_BITS).alias("bit"))
    return {r["block"]: bytes(r["bits"]) for r in blocks.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()}


def _may_be_in(blocks: dict[int, bytes], term: str) -> bool:
    block, bit = divmod(zlib.crc32(term.encode("utf-8", "replace")) % FILTER_BITS, BLOCK_BITS)
    return block in blocks and bool(blocks[block][bit >> 3] >> (bit & 7) & 1)


def places(text: str, spans: list[Span], blocks: dict[int, bytes]) -> list[tuple[str, int, int]]:
    """(word, start, end) of each word outside ``spans`` that may be in the filter ``blocks``."""
    words = {w for w in set(_TERM.findall(text)) if _may_be_in(blocks, w.lower())} if blocks else ()
    found, following, free = [], 0, 0
    for m in _TERM.finditer(text) if words else ():
        while following < len(spans) and spans[following][0] < m.end():
            free = max(free, spans[following][2])
            following += 1
        if m.start() >= free and m[0] in words:
            found.append((m[0].lower(), m.start(), m.end()))
    return found


_FOUND = "spans array<struct<start:int,kind:int,end:int>>, words array<struct<term:string,start:int,end:int>>"


def _scan(blocks: dict[int, bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        word = pa.list_(pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for part in text_slices(batch):
                texts = [t or "" for t in part["text"].to_pylist()]
                found = [identifiers(t) for t in texts]
                yield pa.record_batch(
                    [
                        part["doc"],
                        pa.array([[dict(zip(("start", "kind", "end"), s)) for s in x] for x in found], span),
                        pa.array([[dict(zip(("term", "start", "end"), w)) for w in places(t, x, blocks)] for t, x in zip(texts, found)], word),
                    ],
                    ["doc", "spans", "words"],
                )

    return scan


def revealing_terms(near: DataFrame, docs: DataFrame) -> DataFrame:
    """(value, term) where the term gives away more than ``MAX_DISCLOSURE`` of the value.

    ``near`` has (value, term, row, copy_key) for each word beside a value. Probabilities are
    shares of all rows of ``docs``; in how many a term occurs is counted over whole texts."""
    joint = near.groupBy("value", "term").agg(F.count_distinct("row").alias("both"), F.count_distinct("copy_key").alias("texts"))
    values = near.groupBy("value").agg(F.count_distinct("row").alias("with_value"))
    terms = document_frequencies(docs).withColumnRenamed("documents", "with_term")
    n = docs.agg(F.count("*").alias("n"))
    # all but a few pairs go before the word counts are joined
    joint = joint.where(F.col("texts") >= MIN_TEXTS).join(values, "value").join(terms, "term").join(F.broadcast(n))
    information = -F.log(F.col("with_value") / F.col("n"))
    mutual = F.log(F.col("both") * F.col("n") / (F.col("with_value") * F.col("with_term")))
    return joint.where(mutual > MAX_DISCLOSURE * information).select("value", "term")


def find_private_data(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Rows (doc, spans): ``doc`` holds the row of ``docs`` as a struct, without ``text`` unless
    ``keep_text``, and ``spans`` its (start, kind, end) in order; kinds count along ``KINDS``,
    positions count code points and ends are exclusive.

    A null text has no spans. Repeated rows get the same spans each, and exact copies count as one
    text when a term's support is counted. In a table of one document no term can be revealing."""
    columns = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != "text"]
    keyed = docs.select(F.xxhash64("text").alias("copy_key"), "text")
    near = keyed.mapInArrow(_contexts, "copy_key long, near array<struct<value:string,term:string>>")
    near = stored(near.withColumn("row", F.monotonically_increasing_id()).select("row", "copy_key", F.inline("near")), "private_data")
    revealing = stored(revealing_terms(near, docs).select("term").distinct(), "private_data")
    texts = docs.select(F.struct(*columns).alias("doc"), "text")
    found = texts.mapInArrow(_scan(term_filter(revealing)), StructType([texts.schema["doc"], *StructType.fromDDL(_FOUND)]))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "private_data")
    terms = (
        found.select("row", F.inline("words")).join(revealing, "term", "left_semi")
        .groupBy("row").agg(F.collect_set(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")).alias("terms"))
    )
    spans = F.sort_array(F.concat("spans", F.coalesce("terms", F.array().cast(found.schema["spans"].dataType))))
    return found.join(terms, "row", "left").select("doc", spans.alias("spans"))


def _described(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of ``text`` generalised to its kind in brackets, such as ``[email]``.
    Overlapping spans become one mark, of the first. ``n_chars``, if there is one, is counted anew."""

    def masked(text: Column, spans: Column) -> Column:
        kinds = F.array(*[F.lit(f"[{k}]") for k in KINDS])
        start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

        def step(acc: Column, s: Column) -> Column:
            fresh = s["start"] >= acc["at"]
            gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
            out = F.when(fresh, F.concat(acc["out"], gap, F.get(kinds, s["kind"]))).otherwise(acc["out"])
            return F.struct(out.alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))

        return F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))

    text = F.when(F.size("spans") > 0, masked(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    found = find_private_data(docs)
    return found.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of identifiers per kind, a digest of their places, and all spans of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_private_data(docs, keep_text=False)
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:-1])]
    return found.select("doc.doc_id", *counts, F.sha2(_described(base), 256).alias("base_sha256"), _described(F.col("spans")).alias("spans"))
