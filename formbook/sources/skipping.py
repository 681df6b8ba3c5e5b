"""Parquet data skipping for key lookups.

Parquet stores min/max statistics for every row group and page. If rows are sorted by key and written
in small pages, a predicate on the key lets the reader skip non-matching pages in all columns. A join
cannot do that, so this module converts a DataFrame of keys into a pushdown predicate of bounded size.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from formbook.functions.values import is_in_values, sql_literal
from formbook.operators.joins import filter_by_keys

# Maximum number of keys to list explicitly in IN filters.
LISTED_KEYS = 1_000
# Spark pushes an IN list to Parquet as a chain of comparisons, and a long chain overflows the stack.
# If the session's threshold is lower than this, page skipping uses only each list's min and max.
IN_FILTER_THRESHOLD = 50
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
# Maximum number of range filters used when there are too many keys to list.
KEY_RANGES = 48

# Writer options for tables looked up by their sort key. They increase table size by up to a third.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 256,
    "parquet.size.statistics.enabled": False,
}


def scan_matching(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``filter_by_keys`` with a pushdown predicate so the scan can skip files or pages."""
    return filter_by_keys(df.filter(WantedKeys.of(keys).predicate(keys.columns)), keys)


@dataclass(frozen=True)
class WantedKeys:
    """Lookup keys and a ``sample`` of their distinct rows, which is complete for small key sets."""

    table: DataFrame
    sample: list[Row]

    @classmethod
    def of(cls, keys: DataFrame) -> "WantedKeys":
        """Sample a DataFrame of keys. Rows containing a null never match and are dropped."""
        keys = keys.dropna()
        return cls(
            keys,
            keys.distinct().orderBy(F.xxhash64(*keys.columns)).take(LISTED_KEYS + 1),
        )

    def values(self, name: str) -> list:
        """Return the sorted distinct values of a low-cardinality column, such as a bucket ID."""
        rows = (
            self.sample
            if self._are_few()
            else self.table.select(name).distinct().collect()
        )
        return sorted({row[name] for row in rows})

    def predicate(self, columns: Sequence[str]) -> Column:
        """Build a Parquet pushdown predicate on ``columns`` that matches at least the requested keys."""
        return reduce(and_, map(self._condition, columns), F.lit(True))

    def _condition(self, name: str) -> Column:
        sampled = {row[name] for row in self.sample}
        if _may_have_invalid_utf8(sampled):
            return F.lit(True)
        if self._are_few():
            filters = [
                is_in_values(name, chunk)
                for chunk in batched(sorted(sampled), IN_FILTER_THRESHOLD)
            ]
            return reduce(or_, filters, F.lit(False))
        if len(sampled) <= LISTED_KEYS:
            return WantedKeys.of(self.table.select(name))._condition(name)
        return self._in_ranges(name)

    def _in_ranges(self, name: str) -> Column:
        """Build one range filter per key prefix, so an old outlier does not widen the other ranges."""
        is_integer = isinstance(self.table.schema[name].dataType, IntegralType)
        key_str = (
            F.format_string("%020d", name) if is_integer else F.col(name).cast("string")
        )
        sampled = [
            f"{row[name]:020d}" if is_integer else str(row[name]) for row in self.sample
        ]
        for prefix_length in reversed(range(max(map(len, sampled)) + 1)):
            if len({key[:prefix_length] for key in sampled}) <= KEY_RANGES:
                by_prefix = self.table.groupBy(F.left(key_str, F.lit(prefix_length)))
                ranges = by_prefix.agg(F.min(name), F.max(name)).take(KEY_RANGES + 1)
                if len(ranges) <= KEY_RANGES:
                    break
        if _may_have_invalid_utf8(key for _, *bounds in ranges for key in bounds):
            return F.lit(True)
        bounds = [(sql_literal(low), sql_literal(high)) for _, low, high in ranges]
        filters = [f"{name} >= {low} AND {name} <= {high}" for low, high in bounds]
        return F.expr(" OR ".join(sorted(filters)))

    def _are_few(self) -> bool:
        return len(self.sample) <= LISTED_KEYS


def _may_have_invalid_utf8(keys: Iterable) -> bool:
    """Check for possibly invalid UTF-8 keys, which decode lossily in Python and would not match."""
    return any("\N{REPLACEMENT CHARACTER}" in str(key) for key in keys)
