"""Publish output to a fixed path for external consumers, replacing it only after a complete write.

New files are staged next to the target and then renamed into place, so a failed or interrupted write
leaves the previous output intact. That output is never deleted: it is archived in ``_replaced/NAME``
next to the target, where ``formbook.sources.retention`` lists it for expiry. Only one job at a time
may publish to a path.

The swap takes two renames. They are instant on HDFS and local disks, but copy data on object stores.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from formbook.sources import files

HISTORY_DIR = "_replaced"
STAGED, REPLACED = "staged", "replaced"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` if the block succeeds."""
    history_dir = _history_path(spark, path)
    seq_no = files.next_sequence_number(spark, history_dir)
    staged, replaced = (
        files.join(history_dir, f"{seq_no}-{kind}") for kind in (STAGED, REPLACED)
    )
    try:
        yield staged
        if files.exists(spark, path):
            files.rename(spark, path, replaced)
        files.rename(spark, staged, path)
    except BaseException:
        if files.exists(spark, replaced) and not files.exists(spark, path):
            files.rename(spark, replaced, path)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, staged)
        file_system.delete(hadoop_path, True)
        raise


def published_path(spark: SparkSession, path: str) -> str:
    """Locate the latest complete output: ``path``, unless a job was killed between the two renames."""
    if files.exists(spark, path):
        return str(path)
    history_dir = _history_path(spark, path)
    names = files.list_child_names(spark, history_dir)
    backup_names = [
        name for name in names[-2:-1] if name.replace(REPLACED, STAGED) == names[-1]
    ]
    return files.join(history_dir, *backup_names) if backup_names else str(path)


def _history_path(spark: SparkSession, path: str) -> str:
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    return files.join(parent, HISTORY_DIR, name)
