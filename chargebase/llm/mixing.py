"""Mix sources of text by target weights, evenly at every point of the mixture.

The mixture is a row of slots, one block of words each. Slot number i looks up the i-th van der
Corput point (its bits reversed) in the sources' cumulative quotas: every stretch of slots then
holds each source almost exactly by its weight, and over all slots the quotas come out exactly.
A source's documents, shuffled and laid end to end, are cut into blocks of equal length, and its
slots take them in order; a source whose target exceeds its size starts over."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargebase.llm.line_quality import words_of
from chargebase.llm.running import with_total_before
from chargebase.session import stored

WEIGHTS = (3, 1, 2)
#: Words of the mixture as a share of all words, and how often a source may be read.
MIXTURE_SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 256
#: Slots are made in runs of this length.
RUN = 1 << 16


def source_targets(documents: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) for each source of ``documents`` (source, size).

    Sources in order of code points, null last, get ``weights`` in turn. A target is the source's
    share by weight, ``MAX_PASSES`` times its size at most; what that takes away is shared among the
    others by weight again. With the sources in order of the share at which they reach their
    limit, those that do come first, and one level serves all others."""
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_turn = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    given = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.get(given, (F.row_number().over(in_turn) - 1) % len(weights)))
    limit = F.col("source_size") * float(MAX_PASSES)
    by_limit = Window.partitionBy(F.lit(0)).orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = MIXTURE_SHARE * F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(later))
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    level = F.coalesce(F.first(fits, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(float("inf")))
    return sources.withColumn("level", level).select(
        "source", "source_size", F.least(limit, F.when(limit > 0, F.col("level") * F.col("weight")).otherwise(0.0)).alias("target")
    )


def _reversed_bits(value: Column, bits: int) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(value), bits, "0")), 2, 10).cast("long")


def schedule(targets: DataFrame) -> tuple[DataFrame, int]:
    """(source, block, slot) for each slot of the mixture, and the words in a block."""
    total, n = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")).first()
    bits = max(1, int(total / BLOCK_WORDS + n).bit_length())
    words = max(1, -int(-total // ((1 << bits) - n)))
    quota = F.ceil(F.col("target") / words)
    before = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    owned = targets.withColumn("low", F.coalesce(F.sum(quota).over(before), F.lit(0))).withColumn("high", F.col("low") + quota)
    runs = owned.where("high > low").select("source", "low", "high", F.explode(F.sequence(F.expr(f"low div {RUN}"), F.expr(f"(high - 1) div {RUN}"))).alias("run"))
    points = runs.repartition("source", "run").select(
        "source",
        F.explode(F.sequence(F.greatest("low", F.col("run") * RUN), F.least("high", (F.col("run") + 1) * RUN) - 1)).alias("point"),
    )
    slots = points.select("source", _reversed_bits(F.col("point"), bits).alias("slot"), F.lit(1).alias("one"))
    return with_total_before(slots, "source", ["slot"], "one", "block").select("source", "block", "slot"), words


def mixture_plan(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Which words of which document fill which slot: (row, slot, offset, start, length).

    ``documents`` has (row, source, size, draw), ``draw`` being the random order within the source.
    ``offset`` is the place in the slot, ``start`` the number of the piece's first word in its
    document. A source takes its target's whole words: the last slot may be part-filled."""
    slots, words = schedule(targets)
    placed = with_total_before(documents.where("size > 0"), "source", ["draw", "row"], "size", "first")
    limits = targets.select(F.col("source").alias("of"), "source_size", F.floor("target").alias("limit"))
    passes = placed.join(limits, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "source", "size", "limit", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))).alias("pass"),
        (F.col("first") + F.col("pass") * F.col("source_size")).alias("low"),
    )
    passes = passes.withColumn("high", F.least(F.col("low") + F.col("size"), "limit")).where("low < high")
    pieces = passes.select("*", F.explode(F.sequence(F.expr(f"low div {words}"), F.expr(f"(high - 1) div {words}"))).alias("number"))
    begin, end = F.greatest("low", F.col("number") * words), F.least("high", (F.col("number") + 1) * words)
    pieces = pieces.select(
        "row", F.col("source").alias("of"), "number", (begin - F.col("number") * words).alias("offset"),
        (begin - F.col("low")).alias("start"), (end - begin).alias("length"),
    )
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number"))
    return pieces.join(slots, same).select("row", "slot", "offset", "start", "length")


def mixed_words(docs: DataFrame) -> DataFrame:
    """Rows (doc, size, source_size, target, taken): ``doc`` is the row of ``docs`` as a struct,
    without ``text`` if a column ``size`` gives its number of words, and ``taken`` the number of its
    words in the mixture, repeats counted.

    Null, empty and blank texts have no words and aren't taken. Null is a source like any other.
    The order within a source comes from a hash of doc_id and size, so reruns agree; repeated rows
    are documents of their own."""
    size = F.col("size") if "size" in docs.columns else F.size(words_of(F.coalesce("text", F.lit(""))))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "size"]
    sized = docs.select(F.struct(*others).alias("doc"), "source", size.cast("long").alias("size"), F.xxhash64("doc_id", size).alias("draw"))
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()), "mixing")
    targets = stored(source_targets(sized), "mixing_targets")
    plan = mixture_plan(sized.select("row", "source", "size", "draw"), targets)
    taken = plan.groupBy("row").agg(F.sum("length").alias("taken"))
    named = targets.withColumnRenamed("source", "of")
    return (
        sized.join(taken, "row", "left").join(named, F.col("source").eqNullSafe(F.col("of")))
        .select("doc", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in the mixture's proportions: each row as often as the mixture takes its words, to
    the nearest whole number, so no text is cut."""
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    words = F.size(words_of(F.coalesce("text", F.lit(""))))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), "doc_id", "source", words.alias("size"))
    copies = mixed_words(whole).withColumn("times", times).where("times > 0")
    return copies.select("doc.whole", F.explode(F.sequence(F.lit(1), F.col("times")))).select("whole.*")


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mixture takes from every document of ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", F.size(words_of(F.coalesce("text", F.lit("")))).alias("size"))
    return mixed_words(sized).select("doc.doc_id", "size", "source_size", "target", "taken", "doc.source")
