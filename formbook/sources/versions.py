"""Numbered version directories for saved tables and models.

A lazy plan cannot overwrite the files it reads, and an interrupted rewrite would lose the table.
Each save therefore goes to a new numbered directory, which is committed by marking it as done. An
optional ``note`` holds metadata, such as job progress, and is committed atomically with the data.
Only one job at a time may write to a table.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from formbook.sources import files
from formbook.sources.scratch import releasing_shuffles

# A version holds a full snapshot, one merge's changes, or the compacted changes since the last snapshot.
KINDS = FULL, CHANGES, GATHERED = "full", "changes", "gathered"

_NOTE_FILE = "_note.json"


def add_version(
    spark: SparkSession,
    root: str,
    write_fn: Callable[[str], None],
    kind: str = FULL,
    note: Mapping | None = None,
) -> str:
    """Write the next version under ``root`` with ``write_fn``, commit it and return its path."""
    version_dir = files.join(root, f"{files.next_sequence_number(spark, root)}-{kind}")
    with releasing_shuffles(spark):
        write_fn(version_dir)
    if note:
        files.write_text(spark, files.join(version_dir, _NOTE_FILE), json.dumps(note))
    files.mark_done(spark, version_dir)
    return version_dir


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """List all version names, including uncommitted ones, oldest first."""
    return [
        name for name in files.list_child_names(spark, root) if name.endswith(KINDS)
    ]


def supersedes(candidate: str, name: str) -> bool:
    """Return whether version ``candidate``, once committed, makes version ``name`` obsolete."""
    compacts_changes = candidate.endswith(GATHERED) and not name.endswith(FULL)
    return candidate > name and (candidate.endswith(FULL) or compacts_changes)


def get_current_versions(
    spark: SparkSession, root: str, as_of: str | None = None
) -> list[str]:
    """Return the paths of the latest committed full version and later committed changes, oldest first.

    If ``as_of`` is given, return the versions that were current at that revision.
    """
    current = []
    for name in reversed(list_versions(spark, root)):
        should_skip = as_of and name > as_of or current and supersedes(current[0], name)
        if not should_skip and files.is_done(spark, files.join(root, name)):
            current.insert(0, name)
            if name.endswith(FULL):
                break
    if as_of and not (current[-1:] == [as_of] and current[0].endswith(FULL)):
        raise FileNotFoundError(
            f"Revision {as_of} of {root} has been expired or was never finished."
        )
    return [files.join(root, name) for name in current]


def revision(spark: SparkSession, root: str) -> str | None:
    """Return the name of the latest committed version, if any. It changes with every save."""
    names = reversed(list_versions(spark, root))
    return next(
        (name for name in names if files.is_done(spark, files.join(root, name))), None
    )


def read_current_note(spark: SparkSession, root: str) -> dict:
    """Return the metadata note of the latest committed version, or an empty dict if there is none."""
    name = revision(spark, root)
    if not name or not files.exists(spark, path := files.join(root, name, _NOTE_FILE)):
        return {}
    return json.loads(files.read_text(spark, path))
