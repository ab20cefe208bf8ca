"""Secrets in texts: by pattern, and by how many guesses a value beside a word like "password" takes.

Patterns find assignments to credential names, access keys and long hexadecimal strings. People
also write credentials in plain sentences, next to placeholders such as "changeme". Those values
are judged by the cheapest way to guess them: a value is cut into common words, dates, repeats,
keyboard walks and stretches that must be tried out, so that the bits of all parts are fewest.
What stays expensive is a secret. How common a word is comes from the corpus itself."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargebase.llm.arrow_text import text_slices
from chargebase.llm.corpus_words import document_frequencies
from chargebase.llm.spans import Taken
from chargebase.session import stored

KINDS = ("assign", "access", "hex", "guess")
#: Values that take fewer guesses than 2 to this power are placeholders or plain words.
MIN_BITS = 30.0
MAX_WORD_LETTERS = 20

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# runs that are too short can't hold a longer match, so their length may stand in the pattern
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_WORD = r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[ _-]?key|credentials?|login)"
#: A credential word may end a longer name, and go on after "_", a digit or with a capital.
_NAME = _WORD + r"""(?:[ ]?key)?(?:(?:_|\d|(?-i:(?<=[a-z])[A-Z]))\w{0,60}+)?(?:-[\w-]{1,60}+(?=["']?[ \t]*[:=]))?(?!\w)"""
#: Such a name, at most two small words or a sign, then a value of six characters or more. A
#: credential word, or a name that has a value of its own, isn't the value.
_CONTEXT = re.compile(
    _NAME + r"""["']?[ \t]*(?:(?:(?:is|was|to|as|now|set)\b|:=|=>|->|[:=])[ \t]*){0,2}+["'`(<]?"""
    rf"""(?!{_WORD}[.,;:!?]*(?:["'`)>\s]|$)|[\w-]{{0,60}}?{_NAME}["']?[ \t]*(?:[:=]|->|(?:is|was)\b))"""
    r"""([^\s"'`()<>]{6,})""",
    re.I,
)
_DATES = re.compile(r"(?=((?:19|20)\d\d[-/._]?[01]\d[-/._]?[0-3]\d|[0-3]?\d[-/._]?[0-3]?\d[-/._]?(?:19|20)?\d\d|(?:19|20)\d\d))")
#: Rows and columns of a keyboard.
LINES = "1234567890 qwertyuiop asdfghjkl zxcvbnm 1qaz 2wsx 3edc 4rfv 5tgb 6yhn 7ujm".split()
_WALKS = {w[i:j] for line in LINES for w in (line, line[::-1]) for i in range(len(w)) for j in range(i + 3, len(w) + 1)}
_DATE_BITS = {True: math.log2(120), False: math.log2(120 * 366)}
_CLASSES = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))


def guess_bits(value: str, word_bits: dict[str, float]) -> float:
    """Base-2 logarithm of the guesses that the cheapest segmentation of ``value`` takes.

    ``word_bits`` has the cost of common words in lower case. Each part costs a bit more, for
    knowing where it ends."""
    lower = value.lower()
    tried = [next((math.log2(n) for test, n in _CLASSES if test(c)), math.log2(33)) for c in value]
    parts: list[list[tuple[int, float]]] = [[] for _ in value]
    for i in range(len(value)):
        for j in range(i + 3, min(len(value), i + MAX_WORD_LETTERS) + 1):
            bits = word_bits.get(lower[i:j])
            if bits is not None:
                capitals = sum(c.isupper() for c in value[i:j])
                parts[i].append((j, bits + (1 if capitals in (0, j - i) or value[i].isupper() and capitals == 1 else capitals)))
            if lower[i:j] in _WALKS:
                parts[i].append((j, math.log2(len(_WALKS))))
    for m in _DATES.finditer(value):
        parts[m.start()].append((m.start() + len(m[1]), _DATE_BITS[len(m[1]) == 4]))
    best = [0.0] + [math.inf] * len(value)
    repeats = _Repeats(value)
    for i in range(len(value)):
        for j, bits in (*parts[i], (i + 1, tried[i])):
            best[j] = min(best[j], best[i] + bits + (1 if j > i + 1 else 0))
            repeats.relax(best, i, j, best[i] + bits)
    return best[-1]


class _Repeats:
    """The same part again and again costs its count."""

    def __init__(self, value: str):
        self.value = value
        self.runs: dict[int, list[int]] = {}
        self.cheapest: dict[tuple[int, int, int], tuple[float, int]] = {}

    def until(self, i: int, unit: int) -> int:
        """Where the value stops repeating itself every ``unit`` characters, from ``i`` on."""
        if unit not in self.runs:
            ends = list(range(unit, len(self.value) + unit))
            for k in range(len(self.value) - unit - 1, -1, -1):
                if self.value[k] == self.value[k + unit]:
                    ends[k] = ends[k + 1]
            self.runs[unit] = ends
        return min(self.runs[unit][i], len(self.value))

    def relax(self, best: list[float], i: int, j: int, bits: float) -> None:
        """Lower ``best`` for all repeats of the part from ``i`` to ``j``, which costs ``bits`` with all before it.

        An earlier start of the same run, at lower cost, wins from some count on, as a count costs
        less and less to raise. So a run of any length is gone through about once."""
        unit, end = j - i, self.until(i, j - i)
        if end < j + unit:
            return
        run = (unit, end, i % unit)
        least, start = self.cheapest.get(run, (math.inf, i))
        for times in range(2, (end - i) // unit + 1):
            stop = i + times * unit
            if bits + math.log2(times) >= least + math.log2((stop - start) / unit):
                break
            best[stop] = min(best[stop], bits + math.log2(times) + 1)
        if bits < least:
            self.cheapest[run] = (bits, i)


def patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, number of its kind, end) of each match of the fixed patterns, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), k, m.end()) for k, p in ((1, _ACCESS), (2, _HEX)) for m in p.finditer(text)]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    value = pa.list_(pa.struct([("value", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for part in text_slices(batch):
            spans, values = [], []
            for text in part["text"].to_pylist():
                found = patterns(text or "")
                taken = Taken((s, e) for s, _, e in found)
                spans.append([dict(zip(("start", "kind", "end"), s)) for s in found])
                values.append(
                    [
                        {"value": m[1].rstrip(".,;:!?"), "start": m.start(1), "end": m.start(1) + len(m[1].rstrip(".,;:!?"))}
                        for m in _CONTEXT.finditer(text or "")
                        if not taken.meets(m.start(1), m.end())
                    ]
                )
            yield pa.record_batch([part["doc"], pa.array(spans, span), pa.array(values, value)], ["doc", "spans", "values"])


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [guess_bits(v, {w["term"]: w["bits"] for w in known}) for v, known in zip(batch["value"].to_pylist(), batch["known"].to_pylist())]
        yield pa.record_batch([batch["value"], pa.array(bits, pa.float64())], ["value", "bits"])


def value_strengths(values: DataFrame, docs: DataFrame) -> DataFrame:
    """(value, bits) for the distinct ``value`` of ``values``, one row of which stands for one
    occurrence in ``docs``. A word costs its information in the corpus; what occurs only inside
    such values, as secrets do, isn't a word."""
    distinct = values.groupBy("value").agg(F.count("*").alias("times"))
    runs = distinct.select(F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("term"), "times")
    inside = runs.groupBy("term").agg(F.sum("times").alias("inside"))
    lengths = F.sequence(F.lit(3), F.least(F.length("run"), F.lit(MAX_WORD_LETTERS)))
    pieces = (
        distinct.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("run"))
        .select("value", "run", F.explode(lengths).alias("n"))
        .select("value", "run", "n", F.explode(F.sequence(F.lit(1), F.length("run") - F.col("n") + 1)).alias("at"))
        .select("value", F.substring("run", F.col("at"), F.col("n")).alias("term")).distinct()
    )
    n = docs.agg(F.count("*").alias("n"))
    common = F.col("documents") - F.coalesce("inside", F.lit(0))
    known = (
        pieces.join(document_frequencies(docs), "term").join(inside, "term", "left").where(common > 0).join(F.broadcast(n))
        .groupBy("value").agg(F.collect_list(F.struct("term", F.log2(1 + F.col("n") / common).alias("bits"))).alias("known"))
    )
    empty = F.array().cast(known.schema["known"].dataType)
    return distinct.join(known, "value", "left").select("value", F.coalesce("known", empty).alias("known")).mapInArrow(_judged, "value string, bits double")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Rows (doc, spans): ``doc`` holds the row of ``docs`` without ``text`` as a struct, ``spans`` the
    (start, kind, end) of its secrets in order; kinds count along ``KINDS``, positions count code
    points and ends are exclusive. A null text has none; repeated rows get the same spans each."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*others).alias("doc"), "text")
    ddl = "spans array<struct<start:int,kind:int,end:int>>, values array<struct<value:string,start:int,end:int>>"
    found = texts.mapInArrow(_scan, StructType([texts.schema["doc"], *StructType.fromDDL(ddl)]))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    values = found.select("row", F.inline("values"))
    strong = value_strengths(values, docs).where(F.col("bits") >= MIN_BITS).select("value")
    span = F.struct("start", F.lit(KINDS.index("guess")).alias("kind"), "end")
    guessed = values.join(strong, "value", "left_semi").groupBy("row").agg(F.collect_set(span).alias("guessed"))
    spans = F.sort_array(F.concat("spans", F.coalesce("guessed", F.array().cast(found.schema["spans"].dataType))))
    return found.join(guessed, "row", "left").select("doc", spans.alias("spans"))


def _described(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of pattern matches per kind, a digest of their places, and all secrets' spans of every
    document of ``documents``."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("guess"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:-1])]
    return found.select("doc.doc_id", *counts, F.sha2(_described(base), 256).alias("base_sha256"), _described(F.col("spans")).alias("spans"))
