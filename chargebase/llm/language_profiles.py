"""The language of a text, by comparing high-dimensional vectors of letter sequences.

Every letter owns a random vector of plus and minus ones. Three successive letters are bound into one
vector: the first letter's is turned by two places, the second's by one, and all three are multiplied.
Different sequences get vectors that are nearly at right angles. A text is the bundle, that is the sum,
of the vectors of all its sequences; so is a language, over all texts known to be in it. A text is in
the language whose bundle has the smallest angle to its own.

Letters are lowered, and everything between two words counts as one gap, so that word beginnings and
endings are sequences too. Vectors are drawn from the letters' code points, so any script will do."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargebase.llm.arrow_text import mix, text_slices

DIMENSIONS = 1024
SEQUENCE = 3
UNKNOWN = "und"
#: Texts, and different letter sequences, whose vectors are made at once.
TEXTS, SEQUENCES = 256, 8192
#: Larger ranges of numbers are sorted instead of looked up in a table.
TABLE = 1 << 22


@cache
def _letters() -> np.ndarray:
    """For each code point its own number if it is a letter or a mark on one, otherwise a gap's, 0."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where([unicodedata.category(chr(p))[0] in "LM" for p in points.tolist()], points, 0)


@cache
def letter_vector(letter: int) -> np.ndarray:
    """The random signs of a code point, the same in every task."""
    words = mix(np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ mix(np.array([letter + 1], np.uint64)))
    return np.unpackbits(words.view(np.uint8)).astype(np.int8) * 2 - 1


def _renumbered(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values``, all below ``bound``, and for each value its place among them."""
    if bound > TABLE:
        return np.unique(values, return_inverse=True)
    present = np.zeros(bound, bool)
    present[values] = True
    return np.flatnonzero(present), (np.cumsum(present) - 1)[values]


def bundles(texts: list[str], groups: np.ndarray | None = None) -> np.ndarray:
    """One row a text, or one for each number in ``groups``, which has one for each text: the sum of the
    vectors of all letter sequences. A text without letters has none."""
    lowered = [f" {t.lower()} " for t in texts]
    points = _letters()[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)]
    text = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    # successive gaps of a text are one
    new = np.ones(len(points), bool)
    new[1:] = (points[1:] > 0) | (points[:-1] > 0) | (text[1:] != text[:-1])
    points, text = points[new], text[new]
    letters, points = _renumbered(points, sys.maxunicode + 1)
    count = len(points) - SEQUENCE + 1
    rows = len(texts) if groups is None else int(groups.max(initial=-1)) + 1
    out = np.zeros((rows, DIMENSIONS), np.float32)
    if count < 1:
        return out
    key = np.zeros(count, np.int64)
    for k in range(SEQUENCE):
        key = key * len(letters) + points[k : k + count]
    inside = text[:count] == text[SEQUENCE - 1 :]
    sequences, key = _renumbered(key[inside], len(letters) ** SEQUENCE)
    row = text[:count][inside] if groups is None else groups[text[:count][inside]]
    vectors = np.stack([letter_vector(int(x)) for x in letters])
    for first in range(0, len(sequences), SEQUENCES):
        part, rest = slice(None) if len(sequences) <= SEQUENCES else (key >= first) & (key < first + SEQUENCES), sequences[first : first + SEQUENCES]
        bound = np.ones((len(rest), DIMENSIONS), np.int8)
        for turn in range(SEQUENCE):
            bound *= np.roll(vectors, turn, axis=1)[rest % len(letters)]
            rest = rest // len(letters)
        width = len(bound)
        times = np.bincount(row[part] * width + key[part] - first, minlength=rows * width).reshape(rows, width)
        out += times.astype(np.float32) @ bound.astype(np.float32)
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for part in text_slices(batch):
            for first in range(0, len(part), TEXTS):
                block = part.slice(first, TEXTS)
                yield block, [t or "" for t in block["text"].to_pylist()]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each language's texts in this task. Sums are of whole numbers, so their order is open."""
    sums: dict[str, np.ndarray] = {}
    for block, texts in _blocks(batches):
        langs = block["lang"].dictionary_encode()
        for lang, vector in zip(langs.dictionary.to_pylist(), bundles(texts, langs.indices.to_numpy())):
            sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
    for lang, total in sums.items():
        yield pa.record_batch([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["lang", "i", "value"])


def language_profiles(docs: DataFrame) -> DataFrame:
    """(lang, profile): the bundle of all rows of ``docs`` (lang, text) in each language. Rows without a
    language are left out, and so are languages without a letter."""
    known = docs.where("lang is not null").select("lang", "text")
    sums = known.mapInArrow(_profiles, "lang string, i long, value double").groupBy("lang", "i").agg(F.sum("value").alias("value"))
    profiles = sums.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda x: x["value"]).alias("profile"))
    return profiles.where(F.exists("profile", lambda x: x != 0))


def identify_languages(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows (doc, lang_pred, score): ``doc`` holds the row of ``docs`` without ``text`` as a struct,
    ``lang_pred`` the language of ``profiles`` that is nearest to ``text``, and ``score`` the cosine of
    their angle, at least 0.

    A text that is null or has no letter is ``und`` with a score of 0, as is every text if there are no
    profiles. Of languages at the same angle the first in alphabetical order is taken. Each task gets
    all profiles, 8 kB a language."""
    rows = sorted(profiles.collect())
    names = np.array([r["lang"] for r in rows], object)
    matrix = np.array([r["profile"] for r in rows], np.float64).reshape(-1, DIMENSIONS)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    shared = docs.sparkSession.sparkContext.broadcast((names, matrix.T))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, matrix = shared.value
        for block, texts in _blocks(batches):
            vectors = bundles(texts)
            length = np.linalg.norm(vectors, axis=1)
            lang, score = np.full(len(block), UNKNOWN, object), np.zeros(len(block))
            some = np.flatnonzero(length) if len(names) else []
            if len(some):
                cosines = vectors[some] @ matrix / length[some, None]
                best = cosines.argmax(axis=1)
                lang[some], score[some] = names[best], cosines[np.arange(len(some)), best].clip(0, 1)
            yield pa.record_batch([block["doc"], pa.array(lang, pa.string()), pa.array(score)], ["doc", "lang_pred", "score"])

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*others).alias("doc"), "text")
    return texts.mapInArrow(identify, StructType([texts.schema["doc"], *StructType.fromDDL("lang_pred string, score double")]))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document of ``documents``, learned from four fifths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), "lang", "text")
    found = identify_languages(docs.select("doc_id", "held_out", "text"), language_profiles(docs.where("not held_out")))
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")
