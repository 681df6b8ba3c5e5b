"""Scalar expression helpers shared across operators."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark treats NaN as non-null and sorts it above every number."""
    return F.when(~F.isnan(number), number)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 4) -> Column:
    """Divide two counts and round half to even. Decimal division keeps rounding ties exact."""
    ratio = F.try_divide(
        numerator.cast("decimal(18,0)"), denominator.cast("decimal(18,0)")
    )
    return F.bround(ratio, digits).cast("double")


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown through a projection inlines the expression at every reference. The optimizer
    cannot do that with the output of a generator. Use at most once per ``select``.
    """
    return F.explode(F.array(value))


def is_in_values(name: str, values: Collection[str | int | date]) -> Column:
    """Build an ``IN`` predicate for long lists, where ``isin`` makes several JVM calls per value."""
    return (
        F.expr(f"{name} IN ({', '.join(map(sql_literal, values))})")
        if values
        else F.lit(False)
    )


def sql_literal(value: str | int | date) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded to avoid escaping."""
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return f"DATE '{value}'" if isinstance(value, date) else f"{value:d}L"


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
