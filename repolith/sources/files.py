"""File sinks and their read-back: Parquet datasets and quoted CSV exports.

Nothing here deletes: exports refuse an existing path, and datasets that must
be replaced are published as versions (see :mod:`repolith.sources.versioned`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def csv_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text: numbers in plain decimal, timestamps in UTC with six fraction digits."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), CSV_TIME_FORMAT)
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write every row and column as UTF-8 CSV with a header, every field quoted.

    Embedded quotes are doubled; leading and trailing spaces and line breaks
    inside values are kept; NULL is written as an empty quoted field. Rows
    go to one part file per task unless ``single_file`` is asked for (which
    funnels the export through one task).
    """
    out = csv_text_columns(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").csv(
        path, header=True, quoteAll=True, escape='"', encoding="UTF-8",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as text columns (multi-line values, doubled quotes)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.csv(path, schema=schema, header=True, multiLine=True, escape='"', encoding="UTF-8",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
