"""Document fingerprints from closed syncmers.

A syncmer is a run of ``KMER`` words whose smallest word, by hash, stands first or last in it. Only
the run itself decides, not what surrounds it, so a passage has the same syncmers wherever it
occurs: they serve as anchors. Two texts match where both have the same two successive anchors at
the same distance. A text's fingerprint holds a hash for each such link, with the distance in it, so
matching by position needs no more than the intersection of two fingerprints. It grows with the
text: a passage of 60 words that two long texts share shows as well as in short ones.

All steps are array expressions on the document's own row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargebase.llm.line_quality import words_of
from chargebase.llm.running import with_total_before

KMER = 5


def _runs(text: Column) -> Column:
    """Each run of ``KMER`` word hashes, as a struct. The text's ends count as words, chosen so that the
    first and the last run are syncmers: the shortest text has two."""
    start, end = (F.array(*[F.lit(k).cast("long") for k in ks]) for ks in (range(KMER - 1), reversed(range(KMER - 1))))
    words = F.concat(start, F.transform(words_of(text), lambda w: F.xxhash64(w)), end)
    # a one-element transform names the array, so that it is computed once
    return F.transform(
        F.array(words), lambda w: F.arrays_zip(*[F.slice(w, k + 1, F.size(w) - KMER + 1).alias(f"w{k}") for k in range(KMER)])
    )[0]


def _is_syncmer(run: Column) -> Column:
    edge = F.least(run["w0"], run[f"w{KMER - 1}"])
    return edge <= F.least(*[run[f"w{k}"] for k in range(1, KMER - 1)])


def anchors(text: Column) -> Column:
    """Array of (word, hash) for each syncmer: the number of its first word and its hash."""
    numbered = F.transform(_runs(text), lambda run, i: F.struct((i - KMER + 1).alias("word"), run.alias("run")))
    return F.transform(
        F.filter(numbered, lambda a: _is_syncmer(a["run"])), lambda a: F.struct(a["word"], F.xxhash64(a["run"]).alias("hash"))
    )


def fingerprint(text: Column) -> Column:
    """A 32-bit hash for each two successive anchors and their distance, in order of the text. By chance,
    two texts of 25,000 words have one in common in one of 40 cases."""
    def links(found: Column) -> Column:
        following = F.slice(found, 2, F.size(found) - 1)
        return F.zip_with(F.slice(found, 1, F.size(found) - 1), following, lambda a, b: F.hash(a["hash"], b["hash"], b["word"] - a["word"]))

    return F.transform(F.array(anchors(text)), links)[0]


def likeness(a: Column, b: Column) -> Column:
    """Share, from 0 to 1, of the two texts' distinct links that both have."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def in_hex(links: Column) -> Column:
    return F.array_join(F.transform(links, lambda h: F.lower(F.right(F.lpad(F.hex(h), 8, "0"), F.lit(8)))), "")


def next_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, before, n_before): each document, the one that it follows in descending order of
    doc_id, and that one's number of code points. The first follows the last. Repeated ids count
    once, rows without an id not at all."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.length("text")).alias("n_before"))
    placed = with_total_before(ids.withColumn("one", F.lit(1)), None, [F.col("doc_id").desc()], "one", "place")
    n = placed.agg(F.count("*").alias("n"))
    follower = placed.crossJoin(F.broadcast(n)).select(
        F.col("doc_id").alias("before"), "n_before", ((F.col("place") + 1) % F.col("n")).alias("place")
    )
    return placed.select("doc_id", "place").join(follower, "place").select("doc_id", "before", "n_before")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and an edited copy of it, whose last third is
    replaced by the beginning of the next document, and compare them.

    Measures how a fingerprint follows edits: ``near_edited`` is the likeness of a text to its edited
    copy, ``near_next`` to the next document. A null text counts as empty. Rows without a doc_id have
    no next document: their edited copy lacks the last third, and ``near_next`` is null. Of texts
    that share a doc_id one serves as the next document."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # both joins take the same rows, so that texts are shuffled once
    named = docs.where("doc_id is not null")
    heads = (
        named.join(next_documents(docs), "doc_id")
        .select(
            F.col("before").alias("doc_id"), F.expr("left(text, n_before div 3)").alias("head"), fingerprint(F.col("text")).alias("next_links")
        )
        .dropDuplicates(["doc_id"])
    )
    both = named.join(heads, "doc_id").unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 3)"), F.coalesce(F.expr("left(head, length(text) div 3)"), F.lit("")))
    both = both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "next_links",
        F.transform(F.array("text", edited), fingerprint).alias("links"),
    )
    own, changed = F.col("links")[0], F.col("links")[1]
    return both.select(
        "doc_id", "n_chars", "edited_sha256", in_hex(own).alias("fingerprint"), in_hex(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"), likeness(own, F.col("next_links")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document of ``documents`` and of its edited copy, with their likeness."""
    return compare_with_edits(spark.read.parquet(f"{source_dir}/documents.parquet"))
