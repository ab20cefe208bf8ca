"""Line-first quality rules: bad lines go first, then documents that lost too much text.

Everything is a DataFrame expression on the document's own row, so the job is one scan without
a shuffle, whatever the size of the table or of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Marks of menus, markup and shouting. Prose has few of them per word.
NOT_MARKS = r"[^|»›•·→<>#*$%&!?{}~^=\\]+"
MAX_MARKS_PER_WORD = 0.3
SENTENCE_MARK = r"[.!?…:;。！？]"
#: Marks of other scripts. Thai and Lao have none, so their letters count as such.
OTHER_SENTENCE_MARK = (
    r"[\u037E\u0589\u061B\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D\u083E\u0964\u0965\u0DF4"
    r"\u0F0D-\u0F12\u104A\u104B\u1362-\u1368\u166E\u1735\u1736\u17D4\u17D5\u1803\u1809\u1944\u1945\u1AA8-\u1AAB"
    r"\u1B5A\u1B5B\u1B5E\u1B5F\u1C3B\u1C3C\u1C7E\u1C7F\u203C\u203D\u2047-\u2049\u2CF9-\u2CFB\u2E2E\u3002\uA4FF"
    r"\uA60E\uA60F\uA6F3\uA6F7\uA876\uA877\uA8CE\uA8CF\uA92F\uA9C8\uA9C9\uAA5D-\uAA5F\uAAF0\uAAF1\uABEB\uFE52"
    r"\uFE56\uFE57\uFF01\uFF0E\uFF1A\uFF1B\uFF1F\uFF61\x{11047}\x{11048}\x{110BE}-\x{110C1}\x{11141}-\x{11143}"
    r"\p{IsThai}\p{IsLao}]"
)
#: Prose has sentence punctuation in or around a line of this many words or more; lists of links don't.
MIN_WORDS_TO_PUNCTUATE = 12
#: Successive lines of up to this many characters may be one paragraph, broken to fit a page; a
#: longer line is a paragraph of its own.
MAX_WRAPPED_CHARS = 120
#: Phrases of page frames, in lower case.
BOILERPLATE = [
    "all rights reserved", "terms of service", "terms of use", "privacy policy", "cookie policy",
    "uses cookies", "accept cookies", "accept all cookies", "enable javascript", "lorem ipsum",
    "skip to content", "skip to main content", "subscribe to our newsletter",
]
#: A line of so many times a phrase's length isn't condemned by it.
BOILERPLATE_LENGTHS = 10

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document must keep this share of its characters once its bad lines are gone.
MIN_KEPT_SHARE = 0.5


def words_of(text: Column) -> Column:
    """The text's words (runs of anything but ASCII white space), in order."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_RUN))


def paragraphs_of(text: Column) -> Column:
    """The text cut at blank lines and around lines that are too long to be part of a wrapped paragraph."""
    apart = F.regexp_replace(text, rf"(?m)^[^\n]{{{MAX_WRAPPED_CHARS + 1},}}$", "\n$0\n")
    return F.split(apart, r"\n[\x20\x09-\x0D]*\n")


def punctuated(text: Column) -> Column:
    """Whether the text has a sentence mark. The common ones are looked for first, as that is quicker."""
    return text.rlike(SENTENCE_MARK) | text.rlike(OTHER_SENTENCE_MARK)


def _word_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def line_passes(line: Column) -> Column:
    """Whether a line with words has few marks and no boilerplate phrase."""
    lower = F.lower(line)
    fails = F.length(F.regexp_replace(line, NOT_MARKS, "")) > _word_count(line) * MAX_MARKS_PER_WORD
    for phrase in BOILERPLATE:
        # a long line is prose that mentions the phrase
        fails |= F.contains(lower, F.lit(phrase)) & (F.length(line) < len(phrase) * BOILERPLATE_LENGTHS)
    return ~fails


def good_lines(text: Column, lines: Column) -> Column:
    """Those of the text's ``lines`` that read as prose, in order: they pass, and long ones have some
    sentence punctuation. Sentences of a wrapped paragraph end in few of its lines, so a line
    without a mark is judged by its paragraph."""

    def short(line: Column) -> Column:
        return _word_count(line) < MIN_WORDS_TO_PUNCTUATE

    def of_paragraph(paragraph: Column) -> Column:
        own = F.filter(F.split(paragraph, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
        return F.filter(F.when(punctuated(paragraph), own).otherwise(F.filter(own, short)), line_passes)

    # paragraphs matter only to texts that have a long line without a mark
    unclear = F.exists(lines, lambda line: ~punctuated(line) & ~short(line))
    return F.when(unclear, F.flatten(F.transform(paragraphs_of(text), of_paragraph))).otherwise(F.filter(lines, line_passes))


def _repeated_words(words: Column, n_words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more.

    Most texts repeat no window, which their distinct hashes tell. In the others, sorting brings
    equal windows together; the starts of repeated windows, in order, then cover three words
    each, or as many as lie before the next start."""
    n = n_words - 2
    hashes = F.transform(
        F.arrays_zip(F.slice(words, 1, n), F.slice(words, 2, n), F.slice(words, 3, n)), lambda w: F.xxhash64(w)
    )

    def counted(hashes: Column) -> Column:
        ordered = F.sort_array(F.arrays_zip(hashes.alias("h"), F.sequence(F.lit(0), F.size(hashes) - 1).alias("i")))
        return F.transform(F.array(ordered), covered)[0]

    def covered(ordered: Column) -> Column:
        neighbours = F.arrays_zip(
            F.slice(ordered, 1, F.size(ordered) - 1).alias("a"), F.slice(ordered, 2, F.size(ordered)).alias("b")
        )
        equal = F.filter(neighbours, lambda p: p["a"]["h"] == p["b"]["h"])
        starts = F.sort_array(F.array_distinct(F.flatten(F.transform(equal, lambda p: F.array(p["a"]["i"], p["b"]["i"])))))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        )

    # a one-element transform names an intermediate array, so that it is computed once
    found = F.transform(
        F.array(hashes), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(counted(h))
    )[0]
    return F.when(n_words < 4, F.lit(0)).otherwise(found)


def assess_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add to each document its ``quality`` struct: the word, symbol, line and repetition counts,
    ``clean_text`` (the text without its bad lines), ``base_failed`` and ``kept``.

    A document is kept unless it has under 50 words, over half of its words lie in repeated
    3-word windows, or its good lines hold less than half of its characters or under 50
    words. A null or empty text has no words and isn't kept. All input columns stay as they are;
    a column that is already named ``quality`` is replaced. Repeated rows are judged alike."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    staged = docs.withColumn(
        "quality", F.struct(body.alias("text"), words_of(body).alias("words"), lines.alias("lines"))
    )
    q = F.col("quality")
    # a generator between the steps keeps the optimiser from computing the arrays again
    staged = _named_once(staged, F.struct(
        q["text"].alias("text"), q["words"].alias("words"), q["lines"].alias("lines"),
        good_lines(q["text"], q["lines"]).alias("good"), F.size(q["words"]).alias("n_words"),
    ))
    clean = F.array_join(q["good"], "\n")
    staged = _named_once(staged, F.struct(
        q["n_words"].cast("long").alias("n_words"),
        F.length(F.array_join(q["words"], "")).cast("long").alias("word_chars"),
        F.regexp_count(q["text"], F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(q["lines"]) - F.size(F.array_distinct(q["lines"]))).cast("long").alias("n_dup_lines"),
        _repeated_words(q["words"], q["n_words"]).cast("long").alias("n_repeat_words"),
        (F.size(q["lines"]) - F.size(q["good"])).cast("long").alias("n_bad_lines"),
        clean.alias("clean_text"),
        F.when(F.size(q["lines"]) == F.size(q["good"]), q["n_words"]).otherwise(F.size(words_of(clean))).alias("n_clean_words"),
        (F.length(clean) / F.greatest(F.length(F.array_join(q["lines"], "\n")), F.lit(1))).alias("share_kept"),
    ))
    base_failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
    kept = (
        ~base_failed
        & (q["n_clean_words"] >= MIN_WORDS)
        & (q["share_kept"] >= MIN_KEPT_SHARE)
    )
    return staged.withColumn("quality", q.withField("base_failed", base_failed).withField("kept", kept))


def _named_once(df: DataFrame, value: Column) -> DataFrame:
    others = [F.col(f"`{c}`") for c in df.columns if c != "quality"]
    return df.select(*others, F.explode(F.array(value)).alias("quality"))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The kept documents with the columns of ``docs``; ``text`` has only its good lines, and
    ``n_chars``, if there is one, counts them."""
    # other columns stay inside a struct, where no name of theirs can clash
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    good = assess_lines(docs.select(others.alias("doc"), "text")).where("quality.kept")
    new = {"text": F.col("quality.clean_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("quality.clean_text").cast(docs.schema["n_chars"].dataType)
    return good.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document of ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bad_lines", "base_failed", "kept"]
    return assess_lines(docs).select("doc_id", *[F.col(f"quality.{n}").alias(n) for n in names])
