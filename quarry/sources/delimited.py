r"""Tab-separated text files that lose nothing, and their typed reader.

One line is one record, and each file starts with a line of the column names.  In a
field ``\\`` stands for a backslash, ``\t`` for a tab, ``\n`` and ``\r`` for line ends
and ``\-`` for nothing.  A field that is only ``\N`` is null, so null and empty text
differ.  A record that reads like the header starts with ``\-`` to tell them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.cleaning import first_failure

NULL = r"\N"
ESCAPES = [("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r"), ("", r"\-")]
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"     # with the offset, so that it names one instant
_ROW_BITS = 33                                        # of monotonically_increasing_id, per partition


def _written(field: T.StructField) -> Column:
    """A value as it stands in the file."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        value = F.date_format(value, TIME_FORMAT)
    value = F.replace(value.cast("string"), F.lit("\\"), F.lit(r"\\"))
    for plain, escaped in ESCAPES:
        if plain:
            value = F.replace(value, F.lit(plain), F.lit(escaped))
    return F.coalesce(value, F.lit(NULL))


def _read(text: Column) -> Column:
    """The text that a field stands for, null for the null mark."""
    def plain(part: Column) -> Column:
        for value, escaped in ESCAPES:
            part = F.replace(part, F.lit(escaped), F.lit(value))
        return part
    # Double backslashes come first: what stands between them holds only the other escapes.
    parts = F.transform(F.split(text, r"\\\\", -1), plain)
    return F.when(text == NULL, None).when(text.contains("\\"), F.array_join(parts, "\\")).otherwise(text)


def write_delimited(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a table as gzip text files with headers, replacing the folder.

    A gzip file is read by one task, so ``rows_per_file`` bounds the work of each reader.
    """
    header = "\t".join(df.columns)
    line = F.concat_ws("\t", *[_written(f) for f in df.schema.fields])
    line = F.when(line == header, F.concat(F.lit(r"\-"), line)).otherwise(line)
    row = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    # The writer starts a new file after so many rows; the first row of each brings the header.
    (df.select(line.alias("line"), row.alias("row"))
     .select(F.when(F.col("row") % rows_per_file == 0, F.concat(F.lit(header + "\n"), "line"))
             .otherwise(F.col("line")).alias("value"))
     .write.mode("overwrite").option("compression", "gzip").option("lineSep", "\n")
     .option("maxRecordsPerFile", rows_per_file).text(path))


def parse_delimited(lines: DataFrame, schema: T.StructType,
                    required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed rows, and the records that do not fit the schema as (value, reason).

    ``lines`` has one text column ``value``.  Lines equal to the header of ``schema`` are passed
    over wherever they stand.  A record is rejected for too few or too many fields, an escape
    that does not exist, a value that its type cannot hold, or null in a ``required`` column.
    """
    fields = F.split("value", "\t", -1)
    count = F.size("fields")
    checks = [(count >= len(schema), "too_few_fields"), (count <= len(schema), "too_many_fields"),
              (~F.exists("fields", lambda f: (f != NULL) & F.regexp_replace(
                  f, r"\\[\\tnr-]", "").contains("\\")), "bad_escape")]
    typed = []
    for i, field in enumerate(schema.fields):
        text = _read(F.get("fields", F.lit(i)))
        value = text.try_cast(field.dataType)
        typed.append(value.alias(field.name))
        if field.name in required:
            checks.append((value.isNotNull(), f"bad_{field.name}"))
        elif not isinstance(field.dataType, T.StringType):
            checks.append((value.isNotNull() | text.isNull(), f"bad_{field.name}"))
    checked = (lines.where(F.col("value") != "\t".join(schema.names))
               .select("value", fields.alias("fields")).withColumn("reason", first_failure(*checks)))
    good = checked.where(F.col("reason").isNull()).select(*typed)
    return good, checked.where(F.col("reason").isNotNull()).select("value", "reason")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain or compressed text files; only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path)
