"""Pack tokenised documents into training sequences, similar documents side by side.

Each document's tokens are hashed into a vector, the vector is projected to three dimensions, and
a Hilbert curve through that space turns it into one sort key: documents close on the curve have
similar words. Along this order the token streams are laid end to end and cut every
``SEQUENCE_TOKENS``, so only the last sequence isn't full; it is cut into lengths that are powers
of two, which need no padding either."""

from __future__ import annotations

import os
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargebase.llm.arrow_text import WHITE, mix, string_bytes, text_slices
from chargebase.llm.running import with_total_before
from chargebase.session import stored

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
VECTOR_SIZE = 256
DIMENSIONS, BITS = 3, 16
#: Words whose token ids a worker remembers.
REMEMBERED = 500_000
#: Runs of marks whose token ids a worker remembers.
REMEMBERED_MARKS = 10_000
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: White space isn't cut before these: white space beyond ASCII, and names such as <|endoftext|>, which end a
#: run of white space like the end of a text.
_UNCUT = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)] + [b"<|"]
_UNCUT_PAIRS, _UNCUT_TRIPLES = ([int.from_bytes(w) for w in _UNCUT if len(w) == n] for n in (2, 3))
#: ASCII letters and marks, by byte.
_LETTER, _MARK = np.zeros((2, 256), bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[list(map(ord, _MARKS))] = True

#: Byte-level tokenizers write each byte as one visible character: itself, or the next unused one.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_BYTE_NAMES = "".join(chr(b if b in _VISIBLE else 256 + _HIDDEN.index(b)) for b in range(256))


class _WordIds(dict):
    """Token ids, as bytes, of a word with the white space before it."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.model = self.tokenizer.model
        self.marks = lru_cache(REMEMBERED_MARKS)(self.encode)
        self.earlier: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode_letters(self, text: str) -> bytes:
        # letters, and a space before them, are one word to the tokenizer, which its model takes at
        # a third of the time
        named, _ = charmap_decode(text.encode(), "strict", _BYTE_NAMES)
        ids = [t.id for t in self.model.tokenize(named)]
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED // 2:
            # words that are used again move on from here, the others go at the next turn
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(word)
        if ids is None:
            stem = word.rstrip(_MARKS)
            if stem != word and stem[-1:].isalpha() and "<|" not in word:
                # marks after a letter never share a token with it, but for names such as <|endoftext|>
                ids = self[stem] + self.marks(word[len(stem) :])
            elif word.isalpha() or word[:1] == " " and word[1:].isalpha():
                ids = self.encode_letters(word)
            elif word[:1] == "\n" and word[1:].isalpha():
                ids = self.marks("\n") + self.encode_letters(word[1:])
            else:
                ids = self.encode(word)
        self[word] = ids
        return ids


@cache
def _word_ids(definition: bytes) -> _WordIds:
    return _WordIds(definition)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut where the tokenizer cuts them too, before each white space character that something else
    follows and between a letter and a last mark, and the index of each text's first word (and the end of
    the last text's)."""
    body, at = string_bytes(texts)
    begins = np.zeros(len(body) + 1, bool)
    padded = np.append(body, np.zeros(3, np.uint8))
    white = np.flatnonzero(WHITE[body])
    after = [padded[white + k].astype(np.int64) for k in (1, 2, 3)]
    pair = after[0] << 8 | after[1]
    begins[white[~(WHITE[after[0]] | np.isin(pair, _UNCUT_PAIRS) | np.isin(pair << 8 | after[2], _UNCUT_TRIPLES))]] = True
    begins[at[1:] - 1] = False  # nothing follows the end of a text
    begins[np.flatnonzero(_LETTER[padded[:-2]] & _MARK[padded[1:-1]] & WHITE[padded[2:]]) + 1] = True
    begins[at] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts, len(body))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(body))
    return words, np.searchsorted(starts, at)


def _token_ids(texts: pa.Array, known: _WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each with ``END_OF_DOCUMENT`` behind it, and where each text's begin (and
    the last one's end). Every different word is looked up once."""
    words, first = _words(texts)
    words = words.dictionary_encode()
    ids = [known[w] for w in words.dictionary.to_numpy(zero_copy_only=False)]
    size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    begin = np.cumsum(size) - size
    word = words.indices.to_numpy()
    end = np.append(0, np.cumsum(size[word]))
    place = np.arange(end[-1]) + np.repeat(begin[word] - end[:-1], size[word])
    tokens = np.frombuffer(b"".join(ids), "<u4")[place]
    return np.insert(tokens, end[first[1:]], END_OF_DOCUMENT), end[first] + np.arange(len(first))


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (n x dimensions, integers below
    2**bits), by Skilling's transform of the coordinates' bits."""
    x = cells.T.astype(np.uint64).copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        low = np.uint64((1 << level) - 1)
        for axis in x:
            flip = (axis >> np.uint64(level)) & one == one
            swapped = np.where(flip, np.uint64(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swapped)
            axis ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(level)) & one == one, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << one) | ((axis >> np.uint64(level)) & one)
    return key


@cache
def _projection() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((VECTOR_SIZE, DIMENSIONS))


def curve_position(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hilbert key of each document's hashed, projected vector of token counts. The documents' tokens lie
    one after another in ``ids``; ``at`` is where each begins (and the last ends)."""
    documents = len(at) - 1
    hashed = mix(ids.astype(np.uint64) + np.uint64(1))
    sign = 1.0 - 2.0 * (hashed >> np.uint64(63))
    cell = (hashed % np.uint64(VECTOR_SIZE)).astype(np.int64) + np.repeat(np.arange(documents) * VECTOR_SIZE, np.diff(at))
    vectors = np.bincount(cell, sign, documents * VECTOR_SIZE).reshape(documents, VECTOR_SIZE)
    vectors = np.sign(vectors) * np.sqrt(np.abs(vectors))  # so that a few frequent tokens don't decide
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    span = 1 << BITS
    cells = np.clip((vectors @ _projection() / 6 + 0.5) * span, 0, span - 1)
    return hilbert_key(cells.astype(np.int64), BITS)


def _tokenise(definition) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(definition.value)
        for batch in batches:
            for part in text_slices(batch):
                ids, at = _token_ids(part["text"], known)
                key = curve_position(ids, at)
                # most vocabularies fit two bytes, which halves what is stored and shuffled
                small = [x.astype("<u2" if x.max() < 1 << 16 else "<u4").tobytes() for x in np.split(ids, at[1:-1])]
                yield pa.record_batch(
                    [part["doc"], pa.array(small, pa.binary()), pa.array(np.diff(at)), pa.array(key.astype(np.int64))],
                    ["doc", "ids", "doc_tokens", "curve"],
                )

    return run


def _cut(total: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    full, rest = divmod(total, SEQUENCE_TOKENS)
    tail = [full * SEQUENCE_TOKENS]
    for bit in range(SEQUENCE_TOKENS.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            tail.append(tail[-1] + (1 << bit))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: [] for c in ("row", "start", "length", "ids", "sequence_id", "offset")}
            for k, (body, count, begin) in enumerate(zip(*(batch[c].to_pylist() for c in ("ids", "doc_tokens", "position")))):
                ids = np.frombuffer(body, "<u2" if len(body) == 2 * count else "<u4").astype("<u4")
                at = begin
                while at < begin + count:
                    if at < tail[0]:
                        sequence = at // SEQUENCE_TOKENS
                        first, last = sequence * SEQUENCE_TOKENS, (sequence + 1) * SEQUENCE_TOKENS
                    else:
                        n = int(np.searchsorted(tail, at, "right"))
                        sequence, first, last = full + n - 1, tail[n - 1], tail[n]
                    stop = min(last, begin + count)
                    piece = (k, at - begin, stop - at, ids[at - begin : stop - begin].tobytes(), sequence, at - first)
                    for column, x in zip(columns.values(), piece):
                        column.append(x)
                    at = stop
            rows = pa.array(columns.pop("row"), pa.int64())
            types = {"ids": pa.binary()}
            yield pa.record_batch(
                [batch["doc"].take(rows), batch["doc_tokens"].take(rows), *(pa.array(v, types.get(c, pa.int64())) for c, v in columns.items())],
                ["doc", "doc_tokens", *columns],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of the documents' token streams, each with its place in a training sequence.

    Columns: ``doc`` (the row of ``docs`` without ``text``), ``doc_tokens``, ``start`` (tokens of the
    document before the piece), ``length``, ``ids`` (little-endian 32-bit token ids), ``sequence_id``
    and ``offset``. Every document ends with id 0, so a null or empty text is that id alone.
    Repeated rows are packed as often as they occur. ``tokenizer_file`` is a definition for the
    tokenizers library with a byte-level BPE model, by default ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names; workers get its content, not its path."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*others).alias("doc"), F.col("text"))
    doc = texts.schema["doc"]
    tokens = texts.mapInArrow(_tokenise(definition), StructType([doc, *StructType.fromDDL("ids binary, doc_tokens long, curve long")]))
    tokens = stored(tokens.withColumn("row", F.monotonically_increasing_id()), "packing")
    places = with_total_before(
        tokens.select("row", "curve", "doc_tokens", F.xxhash64("ids").alias("tie")), None, ["curve", "tie", "row"], "doc_tokens", "position"
    )
    total = tokens.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()[0]
    pieces = StructType([doc, *StructType.fromDDL("doc_tokens long, start long, length long, ids binary, sequence_id long, offset long")])
    return tokens.join(places.select("row", "position"), "row").select("doc", "ids", "doc_tokens", "position").mapInArrow(_cut(total), pieces)


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document of ``documents`` lies in the training sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs).select(
        "doc.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
