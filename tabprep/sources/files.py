"""File readers and writers.

Readers take a declared schema by default (no inference pass over the
data); inference is available but opt-in.  Writers replace the target
folder unless told otherwise and write one file per task; a single output
file is produced only on request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: What readers take for a null besides an empty field.  Were it the empty text, as by
#: default, a quoted empty field would be null as well.
NO_TEXT = "\0"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             header: bool = True, columns: Sequence[str] | None = None,
             infer: bool = False, glob: str | None = None) -> DataFrame:
    """Header CSV; ``schema`` declared, or all text, or inferred on request.
    Empty fields read as null, quoted empty ones as empty text."""
    reader = spark.read.option("header", header).option("nullValue", NO_TEXT)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headerless CSV with a declared schema; nulls as in ``read_csv``."""
    return spark.read.schema(schema).option("header", False).option("nullValue", NO_TEXT).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str,
                    glob: str | None = None) -> DataFrame:
    """One JSON object per line, with a declared schema."""
    reader = spark.read.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.json(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | str,
             glob: str | None = None) -> DataFrame:
    """One row per ``row_tag`` element, typed child elements (built-in XML
    source)."""
    reader = spark.read.format("xml").option("rowTag", row_tag).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_text(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line (``value``), blank lines kept."""
    df = spark.read.text(path)
    if with_file:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """All Parquet files of a folder as one table."""
    return spark.read.parquet(path)


def lookup_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small table from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
              mode: str = "errorifexists") -> str:
    """Write CSV; an existing folder is an error unless ``mode`` says to
    replace it (pass ``overwrite`` only for folders made in the same run).
    Nulls become empty fields and empty texts quoted ones, which ``read_csv`` tells apart.  Leading
    and trailing spaces are kept (Spark's writer trims them by default)."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] = ()) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def python_repr(col) -> Column:
    """Text of ``repr(str)`` for common strings: backslash, tab, CR and LF
    escaped; double quotes when the text holds a single quote but no double
    quote, else single quotes with inner single quotes escaped."""
    c = col if isinstance(col, Column) else F.col(col)
    esc = F.regexp_replace(c, r"\\", r"\\\\")
    for raw, shown in (("\t", r"\\t"), ("\n", r"\\n"), ("\r", r"\\r")):
        esc = F.regexp_replace(esc, raw, shown)
    double = F.instr(c, "'") > 0
    double = double & (F.instr(c, '"') == 0)
    single = F.concat(F.lit("'"), F.regexp_replace(esc, "'", r"\\'"), F.lit("'"))
    return F.when(double, F.concat(F.lit('"'), esc, F.lit('"'))).otherwise(single)


def format_pairs(df: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """``('word', n)`` text lines, as Python prints a (str, int) tuple."""
    return df.select(F.format_string("(%s, %d)", python_repr(word), F.col(count)).alias("value"))


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a single string column as text lines."""
    df.write.mode(mode).text(path)
    return path
