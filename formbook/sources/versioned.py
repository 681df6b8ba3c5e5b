"""Versioned tables, where every update appends a new immutable version."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from formbook import schemas
from formbook.operators.dedup import dedup_keep_last, union_by_name
from formbook.operators.joins import filter_by_keys
from formbook.sources import files
from formbook.sources.literal import empty_table
from formbook.sources.skipping import SMALL_PAGE_OPTIONS, WantedKeys
from formbook.sources.versions import (
    CHANGES,
    FULL,
    GATHERED,
    add_version,
    read_current_note,
    get_current_versions,
    list_versions,
)

BUCKETS_SETTING = "spark.formbook.stateBuckets"
DEFAULT_BUCKETS = 16

_LAYOUT_FILE = "_layout.json"
# Marks a full version that rewrites earlier versions without changing the data.
_SAME_ROWS_MARKER = "_SAME_ROWS"
_BUCKET = "bucket"


def save_table(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    note: Mapping | None = None,
) -> None:
    """Save a new version of a table that only supports full overwrites."""

    def write(version_dir: str) -> None:
        df.write.partitionBy(*partition_by).parquet(version_dir)
        _write_layout(df.sparkSession, version_dir, df.schema)

    add_version(df.sparkSession, root, write, note=note)


def read_saved(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Read any saved table at its current revision or ``as_of`` an earlier one."""
    versions = get_current_versions(spark, root, as_of)
    schema, layout = _read_layout(spark, root, versions)
    if layout:
        return VersionedTable(spark, root, schema, **layout).read(as_of)
    return spark.read.schema(schema).parquet(*versions).select(schema.names)


def supports_merge(spark: SparkSession, root: str) -> bool:
    """Return whether a saved table has a key and can therefore be opened as a ``VersionedTable``."""
    return bool(_read_layout(spark, root, get_current_versions(spark, root))[1])


def _write_layout(
    spark: SparkSession, version_dir: str, schema: StructType, **layout
) -> None:
    layout_json = json.dumps({"schema": schema.jsonValue(), **layout})
    files.write_text(spark, files.join(version_dir, _LAYOUT_FILE), layout_json)


def _read_layout(
    spark: SparkSession, root: str, versions: list[str]
) -> tuple[StructType, dict]:
    if not versions:
        raise FileNotFoundError(f"No completely saved table at {root}")
    layout = json.loads(files.read_text(spark, files.join(versions[0], _LAYOUT_FILE)))
    return StructType.fromJson(layout.pop("schema")), layout


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read Parquet table with one row per key.

    ``merge`` writes only the changed rows. Key conflicts are resolved by highest ``order``, then by
    latest merge, so merges are idempotent and a stale row never overwrites a newer one. After
    ``compact_after`` merges, the changes are compacted into one directory; the whole table is
    rewritten only once they reach ``rewrite_share`` of its row count.

    If ``lookup`` columns are set, rows are hash-partitioned on them into ``buckets`` directories,
    sorted by them and written in small pages. ``read_matching`` then reads only the relevant buckets
    and pages. Lookup values must never change for a given key.

    Versions written by this instance are deleted one compaction after they are superseded, so they do
    not accumulate in a long-running stream. Versions from other runs are never deleted.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: Sequence[str]
    order: Sequence[str] = ()
    lookup: Sequence[str] = ()
    buckets: int = DEFAULT_BUCKETS
    compact_after: int = 16
    rewrite_share: float = 0.1
    _written: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "VersionedTable":
        """Open an existing table with its stored schema and layout."""
        schema, layout = _read_layout(spark, root, get_current_versions(spark, root))
        return cls(spark, root, schema, **layout)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(get_current_versions(self.spark, self.root))

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current or ``as_of`` revision. The result is valid for ``compact_after`` merges."""
        return self._read(
            get_current_versions(self.spark, self.root, as_of), None, F.lit(True)
        )

    def read_matching(self, keys: DataFrame, as_of: str | None = None) -> DataFrame:
        """Read the rows that match ``keys``, whose columns must be strings, integers or dates."""
        can_prune = bool(self.lookup) and {*self.lookup} <= {*keys.columns}
        key_filter = WantedKeys.of(
            keys.withColumn(_BUCKET, self._bucket()) if can_prune else keys
        )
        # These columns are constant across all versions of a key, so pushdown can't skip its latest row.
        pushdown_cols = [
            name for name in keys.columns if name in {*self.lookup, *self.key}
        ]
        bucket_ids = key_filter.values(_BUCKET) if can_prune else None
        versions = get_current_versions(self.spark, self.root, as_of)
        return filter_by_keys(
            self._read(versions, bucket_ids, key_filter.predicate(pushdown_cols)), keys
        )

    def changed_since(self, revision: str) -> DataFrame | None:
        """Return the keys upserted or deleted after ``revision``, for incremental downstream updates.

        Return None if any row may have changed because the table was replaced or later versions expired.
        """
        names = list_versions(self.spark, self.root)
        later_names = [name for name in names if name > revision]
        if int(names[-1][:10]) - int(revision[:10]) != len(later_names):
            return None
        version_dirs = [files.join(self.root, name) for name in later_names]
        committed = [path for path in version_dirs if files.is_done(self.spark, path)]
        markers = [
            files.join(path, _SAME_ROWS_MARKER)
            for path in committed
            if path.endswith(FULL)
        ]
        if not all(files.exists(self.spark, marker) for marker in markers):
            return None
        change_dirs = [path for path in committed if path.endswith(CHANGES)]
        return self._scan_changes(change_dirs, None).select(*self.key).distinct()

    def replace(
        self, rows: DataFrame, note: Mapping | None = None, grouped: bool = False
    ) -> None:
        """Overwrite the table with ``rows``.

        Set ``grouped`` if the rows are already evenly partitioned by the lookup columns. This avoids
        a shuffle at the cost of one file per task in every bucket.
        """
        self._add(rows.select(self.schema.names), FULL, note, grouped=grouped)

    def rewrite(self) -> None:
        """Rewrite the current rows and their note as a single full version in this table's layout."""
        rows = read_saved(self.spark, self.root)
        note = read_current_note(self.spark, self.root)
        self._add(rows.select(self.schema.names), FULL, note, same_rows=True)

    def merge(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        note: Mapping | None = None,
    ) -> None:
        """Upsert ``rows``, whose keys must be unique.

        ``replacing`` lists groups, such as games or leagues, whose existing rows are deleted in the
        same commit, so that ``rows`` fully replaces them. Passing complete keys avoids a table lookup.
        """
        merge_no = len(get_current_versions(self.spark, self.root))
        if merge_no == 0:
            self.replace(rows, note)
            return
        changes = _add_change_metadata(
            rows.select(self.schema.names), merge_no, live=True
        )
        if replacing is not None:
            has_full_key = {*self.key, *self.lookup, *self.order} <= {
                *replacing.columns
            }
            deletes = replacing if has_full_key else self.read_matching(replacing)
            changes = union_by_name(
                [changes, _add_change_metadata(deletes, merge_no, live=False)]
            )
        self._add(changes, CHANGES, note)
        if merge_no >= self.compact_after:
            self._compact(note)

    def _bucket(self) -> Column:
        lookup_cols = [
            F.col(name).cast(self.schema[name].dataType) for name in self.lookup
        ]
        return F.pmod(F.xxhash64(*lookup_cols), F.lit(self.buckets))

    def _add(
        self,
        rows: DataFrame,
        kind: str,
        note: Mapping | None,
        same_rows: bool = False,
        grouped: bool = False,
    ) -> None:
        partition_cols = [_BUCKET] if self.lookup else []
        if partition_cols:
            rows = rows.withColumn(_BUCKET, self._bucket())
        if partition_cols and not grouped:
            # Rebalancing keeps the file count per bucket low but splits buckets skewed by a hot key.
            rows = rows.hint("rebalance", _BUCKET)
        layout = {
            "key": self.key,
            "order": self.order,
            "lookup": self.lookup,
            "buckets": self.buckets,
        }

        def write(version_dir: str) -> None:
            sorted_df = rows.sortWithinPartitions(
                *partition_cols, *self.lookup, *self.key
            )
            options = SMALL_PAGE_OPTIONS if self.lookup else {}
            sorted_df.write.options(**options).partitionBy(*partition_cols).parquet(
                version_dir
            )
            _write_layout(self.spark, version_dir, self.schema, **layout)
            if same_rows:
                files.write_text(
                    self.spark, files.join(version_dir, _SAME_ROWS_MARKER), ""
                )

        self._written.append(add_version(self.spark, self.root, write, kind, note))

    def _read(
        self, versions: list[str], bucket_ids: Sequence[int] | None, predicate: Column
    ) -> DataFrame:
        base = self._scan(versions[:1], self.schema, bucket_ids).filter(predicate)
        if len(versions) <= 1:
            return base

        changes = self._scan_changes(versions[1:], bucket_ids).filter(predicate)
        changed_keys = changes.select(
            [F.col(name).alias(f"_{name}") for name in self.key]
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self.key
        ]
        if self.order:
            matched_rows = base.join(changed_keys, join_condition, "left_semi")
            changes = changes.unionByName(
                _add_change_metadata(matched_rows, merge_no=0, live=True)
            )
        latest_rows = self._newest(changes).filter("_live")
        unchanged_rows = base.join(changed_keys, join_condition, "left_anti")
        return unchanged_rows.select(self.schema.names).union(
            latest_rows.select(self.schema.names)
        )

    def _scan(
        self, versions: list[str], schema: StructType, bucket_ids: Sequence[int] | None
    ) -> DataFrame:
        paths = versions
        if bucket_ids is not None:
            partition_names = {f"{_BUCKET}={bucket_id}" for bucket_id in bucket_ids}
            paths = [
                files.join(version, name)
                for version in versions
                for name in files.list_child_names(self.spark, version)
                if name in partition_names
            ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _scan_changes(
        self, versions: list[str], bucket_ids: Sequence[int] | None
    ) -> DataFrame:
        schema = schemas.build_schema(
            self.schema, _merge_no=schemas.INT, _live=BooleanType()
        )
        return self._scan(versions, schema, bucket_ids)

    def _compact(self, note: Mapping | None) -> None:
        base_dir, *change_dirs = superseded = get_current_versions(
            self.spark, self.root
        )
        changes = self._scan_changes(change_dirs, None)
        if (
            changes.count()
            >= self.rewrite_share * self._scan([base_dir], self.schema, None).count()
        ):
            self.rewrite()
        else:
            self._add(
                self._newest(changes).withColumn("_merge_no", F.lit(1)), GATHERED, note
            )
        in_use = {*superseded, *get_current_versions(self.spark, self.root)}
        for path in [path for path in self._written if path not in in_use]:
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)
            self._written.remove(path)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return dedup_keep_last(changes, self.key, [*self.order, "_merge_no", "_live"])


def _add_change_metadata(rows: DataFrame, merge_no: int, live: bool) -> DataFrame:
    return rows.withColumns({"_merge_no": F.lit(merge_no), "_live": F.lit(live)})
