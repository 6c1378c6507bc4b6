"""Headed UTF-8 CSV in and out, in a dialect that reads back to the same rows.

Writing doubles quotes inside values, writes null as nothing and the empty string as ``""``,
and keeps leading and trailing spaces. Reading uses a fixed schema (never inference) and an
unused character as the null marker, so an unquoted empty field reads as null and ``""``
reads as the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\u0000"
CORRUPT_COLUMN = "_raw_line"

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Writes ``df`` as headed CSV into the new folder ``path`` (one file only when asked)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True,
             keep_corrupt: bool = False) -> DataFrame:
    """Reads headed CSV with ``schema``; with ``keep_corrupt`` unreadable rows keep their line.

    ``multi_line`` allows newlines inside quoted fields; it stops a single file from being
    split across tasks, so turn it off for very large files without such fields.
    """
    fields = list(schema.fields)
    if keep_corrupt:
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    reader = (spark.read.schema(T.StructType(fields))
              .option("header", "true").option("quote", '"').option("escape", '"')
              .option("encoding", "UTF-8").option("nullValue", NULL_MARKER)
              .option("multiLine", "true" if multi_line else "false")
              .option("dateFormat", "yyyy-MM-dd")
              .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
              .option("mode", "PERMISSIVE"))
    if keep_corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    return reader.csv(path)


# Header and columns of the events CSV.
EVENTS_CSV_HEADER = ("date", "event", "city", "state", "category")
EVENTS_CSV_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), True), T.StructField("event", T.StringType(), True),
    T.StructField("city", T.StringType(), True), T.StructField("state", T.StringType(), True),
    T.StructField("category", T.StringType(), True)])


def write_events_csv(events: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes event records ``(event_date, event_name, city, state, category)`` as the events CSV.

    ``event_date`` may be a date or ISO text; text is written as it is.
    """
    out = events.select(F.col("event_date").alias("date"), F.col("event_name").alias("event"),
                        "city", "state", "category")
    write_csv(out, path, single_file)


def read_events_csv(spark: SparkSession, path: str, multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed event rows and the rejected records of an events CSV.

    A record whose date is not a valid ``yyyy-MM-dd`` day is rejected with its raw line; all
    other records are returned with text exactly as written (empty stays empty, null null).
    Reading is one pass: the rejected rows are those the CSV parser marks as unreadable.
    """
    raw = read_csv(spark, path, EVENTS_CSV_SCHEMA, multi_line=multi_line, keep_corrupt=True)
    bad = F.col(CORRUPT_COLUMN).isNotNull() | F.col("date").isNull()
    events = raw.where(~bad).select(F.col("date").alias("event_date"), F.col("event").alias("event_name"),
                                    "city", "state", "category")
    rejected = raw.where(bad).select(F.coalesce(CORRUPT_COLUMN, F.lit("")).alias("raw_line"))
    return events, rejected
