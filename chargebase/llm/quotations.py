"""Rebuild conversations from messages that quote each other.

In mail and forum archives a reply often names no parent but quotes it, with ">" before each line,
and the quote holds older quotes with more of them. Each quoted paragraph is hashed in a form that
survives new line breaks, and joined to the latest earlier message that wrote it. So is each sentence,
since replies often trim what they quote. The link at the lowest quote level gives the parent; messages
then form trees, listed in reply order and freed from quotes."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargebase.llm.arrow_text import text_slices
from chargebase.llm.running import with_latest_before, with_total_before
from chargebase.session import checkpoint, stored

_QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)")
#: The line that mail programs put before a quote.
_ATTRIBUTION = re.compile(r"^.{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\s*:\s*$", re.I)

#: Where a sentence ends, in any script.
_SENTENCE_END = re.compile(r"(?<=[.!?…])\s+|(?<=[。！？।۔])\s*")
#: Shorter sentences, such as "Thanks a lot!", stand in too many messages to tell where they come from.
#: Bytes of UTF-8 suit scripts without spaces, too.
MIN_SENTENCE_BYTES = 24


def paragraphs(text: str) -> list[tuple[int, str]]:
    """(quote level, text) of each paragraph: successive lines at one level, between blank lines."""
    found: list[tuple[int, list[str]]] = []
    fresh = True
    for line in text.split("\n"):
        m = _QUOTE.match(line)
        level, body = (m[1].count(">"), line[m.end() :]) if m else (0, line)
        if not body.strip():
            fresh = True
            continue
        if found and level > found[-1][0] and _ATTRIBUTION.match(found[-1][1][-1]):
            found[-1][1].pop()
            if not found[-1][1]:
                found.pop()
        if fresh or not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(body.rstrip())
        fresh = False
    return [(level, "\n".join(lines)) for level, lines in found]


def passage_key(paragraph: str) -> int:
    """64-bit hash of a paragraph's words in lower case."""
    words = " ".join(paragraph.lower().split())
    return int.from_bytes(hashlib.blake2b(words.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def passage_keys(paragraph: str) -> list[tuple[bool, int]]:
    """(whole, key) of the paragraph and, where it has several, of its sentences."""
    parts = [p for p in _SENTENCE_END.split(paragraph) if p]
    long = [p for p in parts if len(p.encode("utf-8", "replace")) >= MIN_SENTENCE_BYTES] if len(parts) > 1 else []
    return [(True, passage_key(paragraph)), *((False, passage_key(p)) for p in long)]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    passage = pa.list_(pa.struct([("level", pa.int32()), ("whole", pa.bool_()), ("passage", pa.int64())]))
    for batch in batches:
        for part in text_slices(batch):
            parsed = [paragraphs(t or "") for t in part["text"].to_pylist()]
            yield pa.record_batch(
                [
                    part["message_id"], part["channel"], part["sent"],
                    pa.array(["\n\n".join(p for level, p in x if not level) for x in parsed], pa.string()),
                    pa.array([[{"level": level, "whole": w, "passage": k} for level, p in x for w, k in passage_keys(p)] for x in parsed], passage),
                ],
                ["message_id", "channel", "sent", "own", "passages"],
            )


def reply_links(parsed: DataFrame) -> DataFrame:
    """(message_id, parent_id) for messages that quote an earlier one of their channel. At one quote
    level, a whole paragraph tells more than a sentence, and the later message wins."""
    passages = parsed.select("channel", "sent", "message_id", F.inline("passages")).distinct()
    # whoever writes a passage without a quote mark is its source from then on
    passages = passages.withColumn("source", F.when(F.col("level") == 0, F.struct("sent", "message_id")))
    found = with_latest_before(passages, ["channel", "passage"], ["sent", "message_id", "level", "whole"], "source", "quoted")
    quotes = found.where("level > 0 and quoted is not null and quoted.message_id <> message_id")
    nearest = F.max_by("quoted.message_id", F.struct(-F.col("level"), F.col("whole"), F.col("quoted.sent"), F.col("quoted.message_id")))
    return quotes.groupBy("message_id").agg(nearest.alias("parent_id"))


def tree_roots(links: DataFrame) -> DataFrame:
    """(message_id, root, depth) for every message with a parent. Each round doubles the distance
    that is covered towards the root."""
    # a root is its own parent at no distance, so that all lookups succeed
    tops = links.select(F.col("parent_id").alias("message_id")).distinct().join(links, "message_id", "left_anti")
    up = links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth"))
    up = checkpoint(up.unionByName(tops.select("message_id", F.col("message_id").alias("root"), F.lit(0).alias("depth"))))
    before = None
    while (now := up.agg(F.sum("depth")).first()[0]) != before:
        before = now
        above = up.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        up = checkpoint(up.join(above, "root").select("message_id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth")))
    return up.where("depth > 0")


def link_quotations(messages: DataFrame) -> DataFrame:
    """(conversation_id, position, message_id, parent_id, depth, text) for every message.

    ``messages`` has (message_id, channel, sent, text): quotes are looked up among the messages that
    were sent earlier in the same channel. A conversation is named by its first message; positions
    count from 0 in order of sending, so a reply always follows its parent. ``text`` has no quotes
    and no lines that introduce them. A message that quotes nothing known starts a conversation.
    Null texts count as empty; messages without a channel or time of sending link to nothing.
    Rows that repeat a message_id are one message, of which one row is kept."""
    known = messages.select("message_id", "channel", F.when(F.col("channel").isNotNull(), F.col("sent")).alias("sent"), "text").dropDuplicates(["message_id"])
    kinds = {f.name: f.dataType.simpleString() for f in known.schema}
    ddl = f"message_id {kinds['message_id']}, channel {kinds['channel']}, sent {kinds['sent']}, own string, passages array<struct<level:int,whole:boolean,passage:long>>"
    parsed = stored(known.mapInArrow(_parse, ddl), "quotations")
    links = checkpoint(reply_links(parsed.where("sent is not null")))
    placed = parsed.select("message_id", "sent", F.col("own").alias("text")).join(links, "message_id", "left").join(tree_roots(links), "message_id", "left")
    placed = placed.select(
        F.coalesce("root", "message_id").alias("conversation_id"), "message_id", "parent_id", F.coalesce("depth", F.lit(0)).alias("depth"), "text", "sent", F.lit(1).alias("one")
    )
    order = with_total_before(placed.drop("text", "parent_id", "depth"), "conversation_id", ["sent", "message_id"], "one", "position")
    return placed.join(order.select("message_id", "position"), "message_id").select(
        "conversation_id", "position", "message_id", "parent_id", "depth", "text"
    )
