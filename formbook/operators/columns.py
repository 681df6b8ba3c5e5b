"""Helpers for validating, renaming, selecting and filling DataFrame columns."""

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if any differ only in case."""
    names = [name.lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Column names differ only in case: {', '.join(duplicates)}")
    return df.toDF(*names)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Add a prefix to every column name."""
    return df.toDF(*[prefix + name for name in df.columns])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return df.drop(*names)


def numeric_columns(
    df: DataFrame, exclude: Collection[str] = (), prefix: str = ""
) -> list[str]:
    """Return the names of numeric columns that start with ``prefix`` and are not in ``exclude``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name.startswith(prefix)
        and field.name not in exclude
    ]


def select_numeric(
    df: DataFrame, exclude: Collection[str] = (), prefix: str = ""
) -> DataFrame:
    """Select the columns returned by ``numeric_columns``."""
    return df.select(numeric_columns(df, exclude, prefix))


def statistic_columns(lines: DataFrame) -> list[str]:
    """Return the box-score column names: all numeric columns except ids and ``team_win``."""
    return [
        name
        for name in numeric_columns(lines, ["team_win"])
        if not name.endswith("_id")
    ]


def fill_missing(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace null and NaN in numeric columns. String and date columns are unchanged."""
    return df.na.fill(value)
