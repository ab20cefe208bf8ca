"""Word sequences that belong together, such as names and set phrases, found in a whole corpus.

Texts are taken in shards of a few megabytes. Each shard gets an FM-index over the numbers of its
words: the rows are the shard's suffixes, sorted by their first few words, and every phrase is an
interval of rows. Reading on inside an interval extends its phrase to the right; the Burrows-Wheeler
transform, which has the word before each suffix, extends it to the left. One such step takes all
intervals of a length at once, so the shard's phrases are listed with their counts length by length.
Counts of equal phrases are then added up over all shards.

Most phrases are rare, and a phrase is at most as frequent as any part of it. The first pass counts words
and pairs by their hashes alone, the next one triples of frequent pairs. Only the last pass spells
phrases out, of frequent triples, pairs and words, and counts them exactly."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargebase.llm.arrow_text import mix, string_bytes, text_slices, word_hashes
from chargebase.session import stored

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase says nothing of its own if a longer one has this many hundredths of its occurrences.
ABSORBED = 80
PHRASES_PER_LANGUAGE = 2000
SHARD_BYTES = 4 << 20
#: Passes know frequent parts by one bit each. The fuller the filter, the more
#: rare phrases are counted in vain.
FILTER_BITS = 1 << 26
BLOCK_BITS = 1 << 15

_KIND = np.zeros(256, np.uint8)  # 1: between words, 2: between pieces
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def numbered_words(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as numbers from 1, with a 0 after each piece, and the distinct words."""
    body, at = string_bytes(column)
    kind = _KIND[body]
    solid = kind == 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(1, np.int64), pa.array([], pa.large_string())
    filled = np.cumsum(solid)
    offsets = np.append(filled[starts] - 1, filled[-1])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[body[solid]])).dictionary_encode()
    piece = np.cumsum(kind == 2)[starts] + np.searchsorted(at, starts, "right")
    symbols = np.zeros(len(starts) + len(np.unique(piece)), np.int64)
    symbols[np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[0]) > 0)] = words.indices.to_numpy() + 1
    return symbols, words.dictionary


class PhraseIndex:
    """FM-index of ``symbols``, in which 0 ends a piece, for phrases of up to ``depth`` words.

    ``suffixes`` has the start of each row's suffix, in the order of the first ``depth`` symbols.
    ``before`` has the symbol before it, and ``left`` leads from the place of a suffix that is one
    symbol longer to the row that it came from."""

    def __init__(self, symbols: np.ndarray, depth: int):
        rank, known = symbols, 1
        while known < depth:
            following = np.concatenate([rank, np.zeros(known, np.int64)])[known:]
            rank = np.unique(rank * (int(rank.max()) + 1) + following, return_inverse=True)[1]
            known *= 2
        self.symbols = symbols
        self.suffixes = np.argsort(rank, kind="stable")
        self.before = symbols[self.suffixes - 1]
        self.left = np.argsort(self.before, kind="stable")

    def intervals(self) -> np.ndarray:
        """For each row the number of the one-word interval that it lies in, or -1."""
        first = self.symbols[self.suffixes]
        return np.where(first > 0, np.cumsum(np.diff(first, prepend=first[0]) > 0), -1)

    def extended(self, interval: np.ndarray) -> np.ndarray:
        """The intervals of all phrases that have one word more on the left than one of ``interval``."""
        word, inner = self.before[self.left], interval[self.left]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (inner[1:] != inner[:-1])
        alive = (word > 0) & (inner >= 0)
        return np.where(alive, np.cumsum(new & alive) - 1, -1)

    def phrases(self, depth: int = MAX_WORDS, keep: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... ``depth`` words: the words of each phrase, one column a word, and its count.

        ``keep`` says of an array of such phrases which ones are wanted, and worth extending."""
        interval, starts = self.intervals(), self.suffixes
        for words in range(1, depth + 1):
            if words == 2:
                starts = starts[self.left] - 1  # where a suffix begins that is one word longer
            if words > 1:
                interval = self.extended(interval)
            rows = np.flatnonzero(interval >= 0)
            head = np.flatnonzero(np.diff(interval[rows], prepend=-1))
            count = np.diff(np.append(head, len(rows)))
            found = self.symbols[starts[rows[head]][:, None] + np.arange(words)]
            if keep is not None:
                good = keep(found)
                interval[rows[np.repeat(~good, count)]] = -1
                found, count = found[good], count[good]
            yield found, count


def _keys(lang: str, hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """A 64-bit key for each word or pair of a language."""
    key = np.full(len(found), zlib.crc32(lang.encode()), np.uint64)
    for word in found.T:
        key = mix(key ^ hashes[word - 1])
    return key


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for part in text_slices(batch, size=SHARD_BYTES):
            for lang in part["lang"].unique().to_pylist():
                yield lang, part["text"].filter(pc.equal(part["lang"], lang))


Rows = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _often(lang: str, hashes: np.ndarray, bits: np.ndarray, words: int) -> Callable[[np.ndarray], np.ndarray]:
    """Whether the first ``words`` words of phrases may be frequent, by the filter ``bits``."""

    def test(found: np.ndarray) -> np.ndarray:
        bit = _keys(lang, hashes, found[:, :words]) & np.uint64(FILTER_BITS - 1)
        return bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1

    return test


def _hashed(bits: Broadcast | None, words: int) -> Rows:
    """Counts by key of the phrases of ``words`` words whose shorter parts are all in the filter; before
    there is a filter, of shorter ones too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _shards(batches):
            symbols, distinct = numbered_words(texts)
            hashes = word_hashes(distinct)[0]
            keep = bits and _often(lang, hashes, bits.value, words - 1)
            for found, count in PhraseIndex(symbols, words).phrases(words, keep):
                if not bits or found.shape[1] == words:
                    yield pa.record_batch([pa.array(_keys(lang, hashes, found).view(np.int64)), pa.array(count)], ["key", "n"])

    return run


def _spelled(bits: Broadcast) -> Rows:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _shards(batches):
            symbols, distinct = numbered_words(texts)
            total = int(np.count_nonzero(symbols))
            yield pa.record_batch([pa.array([lang]), pa.array([None], pa.large_string()), pa.array([total])], ["lang", "phrase", "n"])
            keep = _often(lang, word_hashes(distinct)[0], bits.value, MAX_WORDS - 1)
            for found, count in PhraseIndex(symbols, MAX_WORDS).phrases(MAX_WORDS, keep):
                phrase = pc.binary_join_element_wise(*(distinct.take(pa.array(w - 1)) for w in found.T), pa.scalar(" ", pa.large_string()))
                yield pa.record_batch([pa.array([lang] * len(count), pa.string()), phrase, pa.array(count)], ["lang", "phrase", "n"])

    return run


def _frequent_bits(hashed: DataFrame) -> np.ndarray:
    """The filter of all keys of ``hashed`` (key, n) that occur often enough, 8 MB at any size of corpus."""
    often = hashed.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)
    bit = F.col("key").bitwiseAND(FILTER_BITS - 1)
    blocks = often.groupBy(F.floor(bit / BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(bit % BLOCK_BITS).alias("bits"))
    bits = np.zeros((FILTER_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for row in blocks.collect():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def phrase_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n) for every phrase of up to ``MAX_WORDS`` words that occurs ``MIN_COUNT`` times
    or more in a language of ``docs`` (lang, text), and with a null phrase the language's number of words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    context, known = docs.sparkSession.sparkContext, None
    for words in range(2, MAX_WORDS):
        bits = _frequent_bits(docs.mapInArrow(_hashed(known, words), "key long, n long"))
        known = context.broadcast(bits if known is None else bits | known.value)
    counts = docs.mapInArrow(_spelled(known), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where(F.col("phrase").isNull() | (F.col("n") >= MIN_COUNT))


def collocations(docs: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for the phrases of two words or more in ``docs`` (lang, text).

    Texts are cut into pieces at punctuation and line ends, and A to Z are lowered. Null texts are
    empty, a null language is ``und``, repeated rows count each time, and other columns are ignored.
    ``scored_phrases`` explains the result."""
    return scored_phrases(stored(phrase_counts(docs), "collocations"))


def scored_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the longer phrases in ``counts``, a result of ``phrase_counts``.

    A phrase occurs ``a`` times among the ``n`` words of its language. It is cut where its parts, with
    ``l`` and ``r`` occurrences, stick together least, and the score is 2,000,000 a / (l + r): a million
    if neither part ever occurs alone. Phrases that mostly occur inside one longer phrase are left out."""
    totals = counts.where("phrase is null").select("lang", "n")
    counts = counts.where("phrase is not null").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))
    size = F.size("words")
    longer = counts.where(size > 1)

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = longer.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    first, rest = (counts.select("lang", F.col("phrase").alias(p), F.col("a").alias(c)) for p, c in (("first", "l"), ("rest", "r")))
    wide = "decimal(20,0)"
    score = F.expr(f"cast(cast(a as {wide}) * 2000000 div (cast(l as {wide}) + cast(r as {wide})) as bigint)")
    scored = (
        cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inside = (
        longer.where(size > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("m"))
        .select("lang", "words", "a", "m", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("at"))
        .groupBy("lang", part(F.col("at"), F.col("m")).alias("phrase")).agg(F.max("a").alias("within"))
    )
    own = F.col("within").isNull() | (F.col("within").cast(wide) * 100 < F.col("a").cast(wide) * ABSORBED)
    return scored.join(inside, ["lang", "phrase"], "left").where(own).join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def language_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases that stick together most in each language of ``documents``."""
    found = collocations(spark.read.parquet(f"{source_dir}/documents.parquet").select("lang", "text"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PHRASES_PER_LANGUAGE)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
