"""Remove passages that already stand earlier in the corpus, down to the byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier. To find such strings,
every text is thinned out to anchors: of all short strings within any ``LENGTH`` bytes, the one with
the smallest hash. Equal passages have equal anchors, so only places whose anchor occurs again are
looked at, and all places that may match meet under their anchor, aligned.

The bytes around these places are sorted as a suffix array of many documents is built column by
column: each round puts one byte before every suffix, which reorders them stably by that byte
(the Burrows-Wheeler step), and updates the length of the prefix that neighbours share. Suffixes
that share ``LENGTH`` bytes or more are equal passages, and all but the first of them go. Spark's sorted
shuffle files supply the places in order, so a task holds a few thousand at a time.

An anchor may stand in a third of all texts, as that of a licence line does. Its places never meet.
Instead every string of ``LENGTH`` bytes that has such an anchor is hashed where it lies, the first place
of each hash is found by minima that tasks take before they shuffle, and all other places go."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargebase.llm.arrow_text import mix, string_bytes, text_slices
from chargebase.session import stored

LENGTH = 100
#: Bytes of an anchor. The longer it is, the more anchors are needed.
ANCHOR = 20
BEFORE = LENGTH - ANCHOR
#: Places that a task sorts at once, and the most that an anchor may have for its places to meet.
PLACES = 5_000
_BASE = 0x9E3779B97F4A7C15
_OUTSIDE = 256


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def _hashes(body: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place on."""
    # the hash of a stretch is a difference of running sums, brought to a common power
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((body.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(body) - 1))])
    return mix((sums[size:] - sums[:-size]) * _powers(pow(_BASE, -1, 1 << 64), len(body) - size))


def anchors(column: pa.Array) -> tuple[np.ndarray, ...]:
    """The anchors of every text: for each ``LENGTH`` bytes, the leftmost of the strings of ``ANCHOR`` bytes
    whose hash is smallest. Row, byte position and hash of each, and the first and last start of the
    ``LENGTH`` bytes that have it."""
    body, at = string_bytes(column)
    n = len(body) - ANCHOR + 1
    if n <= BEFORE:
        return (np.zeros(0, np.int64),) * 5
    hashes = _hashes(body, ANCHOR)
    keys = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    # minima of all windows: of the part in one block of the window's size, and of that in the next
    window = BEFORE + 1
    blocks = np.concatenate([keys, np.full(-n % window, np.iinfo(np.uint64).max)]).reshape(-1, window)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    start = np.arange(n - BEFORE)
    least = np.minimum(tail[start], head[start + BEFORE]) & np.uint64(0xFFFFFFFF)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[start]
    inside = start + LENGTH <= at[row + 1]
    row, least, start = row[inside], least[inside].astype(np.int64), start[inside]
    new = np.flatnonzero(np.diff(least, prepend=-1))
    row, least, first, last = row[new], least[new], start[new], start[np.append(new[1:], len(start)) - 1]
    return row, least - at[row], hashes[least].view(np.int64), first - at[row], last - at[row]


#: A place in one number, which shuffles in fewer bytes: 16 bits of the text's key, 34 of the position,
#: and 7 each for how far before it the first and the last start lie.
_KEY, _PLACE, _FIRST = 48, 14, 7


def _unpacked(at: int) -> tuple[int, int, int]:
    place = at >> _PLACE & (1 << _KEY - _PLACE) - 1
    return place, place - (at >> _FIRST & 127), place - (at & 127)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            row, place, value, first, last = anchors(part["text"])
            at = part["text_key"].to_numpy()[row] << _KEY | place << _PLACE | place - first << _FIRST | place - last
            yield pa.record_batch([part["doc"].take(pa.array(row)), pa.array(at), pa.array(value)], ["doc", "at", "anchor"])


def _common_ranges(places: list[dict[str, int | None]]) -> list[tuple[int, int]]:
    """The first and last start of the strings of each very common anchor, which has lost its number."""
    return [_unpacked(p["at"])[1:] for p in places if p["anchor"] is None]


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and first start of all strings of ``LENGTH`` bytes whose anchor is very common."""
    for batch in batches:
        for part in text_slices(batch):
            body, at = string_bytes(part["text"])
            row, first, last = (np.array(x, np.int64) for x in zip(*((k, *r) for k, x in enumerate(part["places"].to_pylist()) for r in _common_ranges(x))))
            size = last - first + 1
            row = np.repeat(row, size)
            start = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
            string = _hashes(body, LENGTH)[at[row] + start].view(np.int64)
            # only the first place of a string here can be the first of all
            order = np.lexsort((start, part["text_key"].to_numpy()[row], part["doc"].to_numpy()[row]))
            string, first = np.unique(string[order], return_index=True)
            start, rows = start[order[first]], pa.array(row[order[first]])
            yield pa.record_batch([pa.array(string), part["doc"].take(rows), part["text_key"].take(rows), pa.array(start)], ["string", "doc", "text_key", "start"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor, as far as the strings of ``LENGTH`` bytes that have it reach."""
    for batch in batches:
        for part in text_slices(batch):
            body, at = string_bytes(part["text"])
            data, rows, around = body.tobytes(), [], []
            for k, found in enumerate(part["places"].to_pylist()):
                for p in found:
                    if p["anchor"] is not None:
                        place, first, last = _unpacked(p["at"])
                        rows.append((k, place << _FIRST | place - first, p["anchor"]))
                        around.append(data[at[k] + first : at[k] + last + LENGTH])
            k, place, anchor = (np.array(x, np.int64) for x in (zip(*rows) if rows else ([], [], [])))
            yield pa.record_batch(
                [part["doc"].take(pa.array(k)), part["text_key"].take(pa.array(k)), pa.array(place), pa.array(anchor), pa.array(around, pa.binary())],
                ["doc", "text_key", "place", "anchor", "around"],
            )


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows, but the last, that never part rows with the same key."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= rows:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held, n = table.slice(cut).to_batches(), n - cut
            rows = max(rows, 2 * n)
    if n:
        yield pa.Table.from_batches(held)


def repeated_starts(group: np.ndarray, order: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For each row of ``columns`` (aligned bytes) and each of the first columns, whether the ``LENGTH``
    bytes from there on also stand in a row of the same group that comes earlier by ``order``.
    ``group`` is ascending."""
    n, width = columns.shape
    starts = width - LENGTH + 1
    found = np.zeros((n, starts), bool)
    rank = np.arange(n)  # rows in the order of their suffixes, by group
    shared = np.where(np.concatenate([[True], group[1:] != group[:-1]]), -1, 0)  # prefix shared with the row before
    for column in range(width - 1, -1, -1):
        symbol = columns[rank, column]
        step = np.argsort(group[rank].astype(np.int64) * 512 + symbol, kind="stable")
        # what two rows now share is the least that all rows between them shared, and this byte
        same = np.zeros(n, bool)
        moved, of = symbol[step], group[rank[step]]
        same[1:] = (moved[1:] == moved[:-1]) & (of[1:] == of[:-1])
        now = np.where(np.concatenate([[True], of[1:] != of[:-1]]), -1, 0)
        pairs = np.flatnonzero(same)
        if len(pairs):
            spans = np.stack([step[pairs - 1] + 1, step[pairs] + 1], axis=1).ravel()
            now[pairs] = np.minimum.reduceat(np.append(shared, 0), spans)[::2] + 1
        rank, shared = rank[step], now
        if column < starts:
            first = np.flatnonzero(shared < LENGTH)
            least = np.minimum.reduceat(order[rank], first)
            found[rank, column] = order[rank] > np.repeat(least, np.diff(np.append(first, n)))
    return found


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches, "anchor", PLACES):
        doc, packed, around = table["doc"].to_numpy(), table["place"].to_numpy(), table["around"].combine_chunks().cast(pa.large_binary())
        _, offsets, data = around.buffers()
        at = np.frombuffer(offsets, np.int64)[around.offset : around.offset + len(around) + 1]
        length = np.diff(at).astype(np.int32)
        place, lead = packed >> _FIRST, (BEFORE - (packed & 127)).astype(np.int32)  # lead: columns before the first start
        columns = np.full((len(doc), BEFORE + LENGTH), _OUTSIDE, np.int16)
        row = np.repeat(np.arange(len(doc), dtype=np.int32), length)
        column = np.arange(at[-1] - at[0], dtype=np.int32)
        column += np.repeat(lead - (at[:-1] - at[0]).astype(np.int32), length)
        columns[row, column] = np.frombuffer(data, np.uint8)[at[0] : at[-1]]
        # equal places of a document that occurs twice share one number
        _, doc_number = np.unique(doc, return_inverse=True)
        order = doc_number.astype(np.int64) << 40 | place
        _, group = np.unique(table["anchor"].to_numpy(), return_inverse=True)
        found = repeated_starts(group, order, columns)
        begin = np.arange(found.shape[1])
        found &= (begin >= lead[:, None]) & (begin + LENGTH <= (lead + length)[:, None])
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        first = place[row] - BEFORE
        rows = pa.array(row)
        yield pa.record_batch(
            [pa.array(doc[row]), table["text_key"].combine_chunks().take(rows), pa.array(first + low), pa.array(first + high - 1 + LENGTH)],
            ["doc", "text_key", "start", "end"],
        )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            body, at = string_bytes(part["text"])
            kept, spans = [], []
            for k, repeats in enumerate(part["repeats"].to_pylist()):
                merged: list[dict[str, int]] = []
                for r in sorted(repeats or [], key=lambda r: r["start"]):
                    if merged and r["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], r["end"])
                    else:
                        merged.append(r)
                own = body[at[k] : at[k + 1]].tobytes()
                edges = [0, *(x for r in merged for x in (r["start"], r["end"])), len(own)]
                kept.append(b"".join(own[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(merged)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([part["doc_id"], pa.array(np.diff(at)), pa.array(spans, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def _known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of each row's very common anchors, but for the ``new`` ones, joined where they overlap."""
    for batch in batches:
        common = []
        for places, new in zip(batch["places"].to_pylist(), batch["new"].to_pylist()):
            starts = np.unique(np.concatenate([np.arange(first, last + 1) for first, last in _common_ranges(places)]))
            starts = np.setdiff1d(starts, np.array(new or [], np.int64), assume_unique=True)
            runs = np.split(starts, np.flatnonzero(np.diff(starts) > LENGTH) + 1) if len(starts) else []
            common.append([{"start": int(r[0]), "end": int(r[-1]) + LENGTH} for r in runs])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch([batch["doc"], batch["text_key"], pa.array(common, span)], ["doc", "text_key", "common"])


def _common_repeats(placed: DataFrame, places: DataFrame) -> DataFrame:
    """(doc, text_key, common): the strings of ``LENGTH`` bytes with very common anchors that also start
    earlier."""
    keys, some = ["doc", "text_key"], F.exists("places", lambda p: p["anchor"].isNull())
    strings = placed.where(some).mapInArrow(_strings, "string long, doc long, text_key long, start long")
    firsts = strings.groupBy("string").agg(F.min(F.struct("doc", "text_key", "start")).alias("place")).select("place.*")
    new = firsts.groupBy(*keys).agg(F.collect_list("start").alias("new"))
    return places.where(some).join(new, keys, "left").mapInArrow(_known, "doc long, text_key long, common array<struct<start:long,end:long>>")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of ``docs`` (doc_id, text): the byte ranges whose
    content stands earlier in the corpus, and the text's other bytes.

    Earlier means a smaller doc_id, or the same document and an earlier start. Strings are judged on
    the input, not on what is left, and never cross documents. Null texts count as empty, rows
    without a doc_id come last and count as one document if their texts are equal, and so do rows
    that repeat a doc_id and its text. Different texts under one doc_id, which shouldn't occur, are told
    apart by 16 bits of a hash only, to keep the many rows small. ``kept`` may end inside a character, so it is binary."""
    # Exact copies are settled by one comparison of digests: all but the first go as a whole. What is
    # left is joined with the same shuffled texts three times.
    last = (1 << 63) - 1
    body = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc"), F.xxhash64(body).bitwiseAND(0xFFFF).alias("text_key"), body.alias("text"))
    key, keys = "doc long, text_key long", ["doc", "text_key"]
    firsts = texts.groupBy(F.md5("text").alias("digest"), "text_key").agg(F.min("doc").alias("doc")).select(*keys, F.lit(True).alias("first"))
    texts = texts.join(firsts, keys, "left")
    found = texts.where("first").select("doc_id", *keys, "text").mapInArrow(_anchors, "doc long, at long, anchor long")
    times = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    # a very common anchor loses its number, and with it the company of its other places
    number = F.when(F.col("n") <= PLACES, F.col("anchor")).alias("anchor")
    at = F.col("at").bitwiseAND((1 << _KEY) - 1).alias("at")
    places = stored(
        found.join(times, "anchor").groupBy("doc", F.shiftrightunsigned("at", _KEY).alias("text_key")).agg(F.collect_set(F.struct(at, number)).alias("places")),
        "repeated_passages",
    )
    placed = texts.where("first").join(places, keys).select("doc_id", *keys, "text", "places")
    around = (
        placed.mapInArrow(_surroundings, f"{key}, place long, anchor long, around binary")
    )
    repeats = (
        around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats, f"{key}, start long, end long")
        .groupBy(*keys).agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )
    repeats = repeats.join(_common_repeats(placed, places), keys, "full").select(
        *keys, F.concat(*(F.coalesce(c, F.array().cast("array<struct<start:long,end:long>>")) for c in ("repeats", "common"))).alias("repeats")
    )
    ddl = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    size = F.octet_length("text").cast("long")
    whole = F.when(F.col("first").isNull() & (size >= LENGTH), F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end"))))
    return texts.join(repeats, keys, "left").select("doc_id", "text", F.coalesce(whole, "repeats").alias("repeats")).mapInArrow(_without, ddl)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document of ``documents`` stands earlier in the table, and a digest of the rest."""
    found = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
