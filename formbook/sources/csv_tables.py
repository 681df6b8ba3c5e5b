"""Read and write spreadsheet-compatible CSV tables that round-trip losslessly."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formbook.sources.publishing import published_path, publishing

# Escape quotes by doubling them (RFC 4180) and preserve whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as nullValue and a quoted one as an empty string. Setting
# nullValue to Unicode noncharacters keeps nulls and empty strings distinct.
_NULL_SENTINEL = chr(0xFFFF) + chr(0xFFFE)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Publish UTF-8 CSV with a header and ISO dates. Existing output is kept until the write completes."""
    with staged_csv(df, path, partition_by):
        pass


@contextmanager
def staged_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> Iterator[str]:
    """Write like ``write_csv``, yield the staging directory, and publish it if the block succeeds."""
    with publishing(df.sparkSession, path) as staging_dir:
        writer = df.write.partitionBy(*partition_by)
        writer.options(**_DIALECT, encoding="UTF-8", lineSep="\n").csv(staging_dir)
        yield staging_dir


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    empty_as_null: bool = False,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read CSV files with a header.

    With a schema, a mismatched header or value raises an error. Without one, the schema is
    inferred, which takes an extra pass and strips leading zeros from ids. ``line_end=None``
    auto-detects the line separator per file, but alters line breaks inside values.
    """
    reader = spark.read.options(
        **_DIALECT,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue="" if empty_as_null else _NULL_SENTINEL,
    )
    return reader.csv(
        published_path(spark, path),
        schema,
        inferSchema=schema is None,
        lineSep=line_end,
    )
