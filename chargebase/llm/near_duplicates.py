"""Near-duplicate groups of documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its five-word shingles. BagMinHash gives each multiset a signature
whose slots agree between two documents with a probability equal to their weighted Jaccard
similarity. Signatures are cut into bands; documents that share a band are candidates, and the
exact overlap of their multisets decides.

Exact copies are folded first, so a group of any size costs one signature from there on. Inside
a band's bucket every document is compared with one pivot, which links a large group of near
copies by as many pairs as it has members. Only buckets that still hold unlinked documents are
compared further, in blocks: a matrix product counts what each two of them share, and only the
links that connect something new are reported."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargebase.llm.arrow_text import bags, mix, text_slices
from chargebase.llm.components import connected_components
from chargebase.session import checkpoint, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the threshold shares none of the bands with a probability of 5 in 100,000.
BANDS, ROWS = 25, 5
#: Documents of a bucket that are compared at once, and shingles counted at once.
BLOCK, COLUMNS = 250, 2048


def bag_min_hash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, n_rows: int, slots: int) -> np.ndarray:
    """Signature of every row's weighted elements: an array of ``n_rows`` x ``slots`` numbers.

    Each element owns a random scatter of points over time, slot and weight level, the same in
    every document; a document sees the points at or below the element's weight. A slot keeps the
    time of the first point that it sees. The levels are split into intervals that double in
    width, (0,1], (1,2], (2,4], ..., each with a Poisson process of its own, so an element costs
    the logarithm of its weight."""
    times = np.full(n_rows * slots, np.inf)
    floor, width = 0, 1
    while (has := weight > floor).any():
        seed = mix(element[has] ^ mix(np.array([floor], np.uint64)))
        _scatter(times, row[has], seed, weight[has] - floor, width, slots)
        floor, width = floor + width, floor + width
    return times.reshape(n_rows, slots)


def _scatter(times: np.ndarray, row: np.ndarray, seed: np.ndarray, room: np.ndarray, width: int, slots: int) -> None:
    """Draw each element's points in order of time until they can't be first in any slot."""
    now, drawn, more = np.zeros(len(row)), 0, 1
    while len(row):
        number = np.arange(drawn + 1, drawn + more + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        bits = mix(seed[:, None] + number)
        gaps = -np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width
        at = now[:, None] + np.cumsum(gaps, axis=1)
        bits = mix(bits ^ np.uint64(0x2545F4914F6CDD1D))
        level = (bits >> np.uint64(32)) % np.uint64(width)
        slot = (bits & np.uint64(0xFFFFFFFF)) % np.uint64(slots)
        seen = level < room[:, None].astype(np.uint64)
        np.minimum.at(times, (row[:, None] * slots + slot.astype(np.int64))[seen], at[seen])
        now, drawn, more = at[:, -1], drawn + more, min(2 * more, 64)
        going = now < times.reshape(-1, slots).max(axis=1)[row]
        row, seed, room, now = row[going], seed[going], room[going], now[going]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            row, element, weight = bags(part["text"], SHINGLE_WORDS)
            times = bag_min_hash(row, element, weight, len(part), BANDS * ROWS)
            slots = mix(times.view(np.uint64))
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS))
            for k in range(ROWS):
                bands = mix(bands ^ slots[:, k::ROWS])
            yield pa.record_batch(
                [
                    part["doc_id"], part["copy_key"],
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                ],
                ["doc_id", "copy_key", "bands"],
            )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose shingle multisets overlap by the threshold or more."""
    for batch in batches:
        for part in text_slices(batch, "text_a"):
            a, b = (bags(part[c], SHINGLE_WORDS) for c in ("text_a", "text_b"))
            sizes = np.bincount(a[0], a[2], len(part)) + np.bincount(b[0], b[2], len(part))
            row, element, weight = (np.concatenate(x) for x in zip(a, b))
            order = np.lexsort((element, row))
            row, element, weight = row[order], element[order], weight[order]
            both = np.flatnonzero((row[1:] == row[:-1]) & (element[1:] == element[:-1]))
            shared = np.bincount(row[both], np.minimum(weight[both], weight[both + 1]), len(part))
            found = shared >= SIMILARITY * (sizes - shared) - 1e-9
            yield pa.record_batch([part["a"].filter(pa.array(found)), part["b"].filter(pa.array(found))], ["a", "b"])


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text")
    joined = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return checkpoint(joined.mapInArrow(_similar, "a long, b long").distinct())


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the successive rows that are equal in ``keys``, also across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch[k].to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        if held and any(held[-1][k][-1] != batch[k][0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _overlaps(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles each two texts share, repeats counted, and how many each has."""
    parts, before = [], 0
    for part in text_slices(pa.record_batch([texts.combine_chunks()], ["text"])):
        row, element, weight = bags(part["text"], SHINGLE_WORDS)
        # the second, third, ... occurrence of a shingle counts as an element of its own
        times = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
        parts.append((np.repeat(row, weight) + before, mix(np.repeat(element, weight) + mix(times.astype(np.uint64)))))
        before += len(part)
    row, element = (np.concatenate(x) for x in zip(*parts))
    _, element, copies = np.unique(element, return_inverse=True, return_counts=True)
    common = copies[element] > 1
    column = (np.cumsum(copies > 1) - 1)[element[common]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], row[common][order]
    shared = np.zeros((before, before), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((before, COLUMNS), np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        shared += has @ has.T
    return shared, np.bincount(row, minlength=before)


def _late_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of a bucket, as few as connect what isn't connected yet."""
    for group in _runs(batches, ["bucket", "i", "j"]):
        node, component = group["doc_id"].to_numpy(), group["component"].to_numpy()
        if (component == component[0]).all():
            continue
        shared, size = _overlaps(group["text"])
        similar = shared >= SIMILARITY * (size[:, None] + size - shared) - 1e-6
        a, b = np.nonzero(np.triu(similar & (component[:, None] != component), 1))
        root = {c: c for c in component.tolist()}
        links = []
        for x, y in zip(a.tolist(), b.tolist()):
            ends = [component[x], component[y]]
            for k in (0, 1):
                while root[ends[k]] != ends[k]:
                    root[ends[k]] = ends[k] = root[root[ends[k]]]
            if ends[0] != ends[1]:
                root[ends[0]] = ends[1]
                links.append((node[x], node[y]))
        if links:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id, copy_key) for every row of ``docs`` (doc_id, text).

    Documents are in one group if a chain of pairs with a similarity of 0.8 or more connects
    them; a group is named by its smallest doc_id. Texts with under five words are similar only
    if their words are equal; null and empty texts have no words and are alike. Rows that repeat
    a doc_id count as one document. A row without a doc_id has no group (null). Other columns
    are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.select("doc_id", "text", F.md5("text").alias("copy_key"))
    sketched = stored(
        keyed.mapInArrow(_sketches, "doc_id long, copy_key string, bands array<long>"), "near_duplicates"
    )
    first = sketched.groupBy("copy_key").agg(F.min("doc_id").alias("node"))
    nodes = sketched.join(first.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    spread = nodes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    member = checkpoint(spread.join(shared, "bucket"))
    links = _verified(member.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct(), docs)

    linked = connected_components(links)
    member = member.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "n", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    unlinked = member.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    open_members = (
        member.join(unlinked.select("bucket"), "bucket", "left_semi")
        .withColumn("side", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("bucket", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "doc_id", "component")
        .join(docs, "doc_id")
    )
    late = (
        open_members.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
        .select("bucket", "i", "j", "doc_id", "component", "text").mapInArrow(_late_links, "a long, b long")
    )
    links = links.unionByName(late)
    groups = first.join(connected_components(links), "node", "left").select(
        "copy_key", F.coalesce("component", "node").alias("group_id")
    )
    found = sketched.select("doc_id", "copy_key").join(groups, "copy_key")
    return found.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("group_id")).alias("group_id"), "copy_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id. Rows without a
    doc_id stay, and of rows that repeat a kept doc_id one stays."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    dropped = groups.where("doc_id <> group_id").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document of ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", "group_id")
