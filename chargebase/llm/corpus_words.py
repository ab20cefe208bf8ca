"""How common words are in a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of three letters or more, in lower case.
WORD = r"\p{L}{3,}"


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(term, documents): in how many rows of ``docs`` (text) each word occurs. Counts are added up
    in every task before the shuffle."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    return docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
