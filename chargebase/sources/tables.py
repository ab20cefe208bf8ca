"""Writing and reading stored tables (Parquet) and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType
from pyspark.sql.window import Window

# CSV options that make a written file read back to exactly the same rows: doubled quotes,
# quoted empty strings (so '' and NULL stay distinct), whitespace kept, embedded line breaks.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}
# On read, an unquoted empty cell becomes the parser's null marker and a quoted empty cell the
# empty value; a marker that cannot occur in text keeps the two apart.
_NULL_MARKER = "\u0000null\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headered CSV without an index column. Booleans are written as ``True``/``False``, the
    spelling the export-cell loader reads (Spark's CSV reader accepts it as well)."""
    cols = [
        F.when(F.col(f"`{f.name}`"), F.lit("True")).when(~F.col(f"`{f.name}`"), F.lit("False")).alias(f.name)
        if isinstance(f.dataType, BooleanType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a headered CSV with declared types; columns are matched by header name."""
    header = spark.read.options(**{**CSV_READ_OPTIONS, "mode": "PERMISSIVE"}).csv(path).columns
    fields = {f.name: f for f in schema.fields}
    ordered = StructType([fields[name] for name in header])
    return spark.read.options(**CSV_READ_OPTIONS).schema(ordered).csv(path)


def append_stations(stations: DataFrame, table_path: str) -> None:
    """Appends rows to a stored stations table (Parquet). Each task writes its own files, so
    the append is as parallel as the input; readers see the new files once the job commits."""
    stations.write.mode("append").parquet(table_path)


def read_export_cells(spark: SparkSession, path: str) -> DataFrame:
    """Reads headered CSV exports of cleaned stations as text cells, one row per data line,
    with ``source_file`` and ``line_no`` (line in its file, counting the header as line 1).
    Cells keep their raw text: an empty field reads as ''. Files are read whole (quoted line
    breaks are allowed), so many moderate files parallelise better than one huge file."""
    options = {**CSV_READ_OPTIONS, "nullValue": _NULL_MARKER, "emptyValue": ""}
    header = spark.read.options(**{**options, "mode": "PERMISSIVE"}).csv(path).columns
    schema = StructType([StructField(c, StringType()) for c in header])
    cells = spark.read.options(**{**options, "mode": "PERMISSIVE"}).schema(schema).csv(path)
    text = F.concat_ws("", *[F.col(f"`{c}`") for c in header])
    cells = cells.select(
        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in header],
        F.url_decode(F.regexp_extract(F.input_file_name(), r"[^/]+$", 0)).alias("source_file"),
        (1 + F.regexp_count(text, F.lit("\n"))).cast("long").alias("_lines"),
        F.monotonically_increasing_id().alias("_order"),
    )
    # cells with line breaks take several lines; a file is read by one task anyway
    earlier = Window.partitionBy("source_file").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    return cells.withColumn("line_no", 2 + F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines", "_order")
