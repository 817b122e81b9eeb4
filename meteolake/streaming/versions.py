"""A table kept current by streaming micro-batches.

Each micro-batch appends its part to a folder of its own, so what it costs depends on its own rows and not
on those stored before.  Readers merge the parts.  How is up to the table; merged rows can be merged again.
No file is ever rewritten or removed.  Compaction stores the merged rows beside the parts, and readers start
from there.

A batch replayed after a restart is written again beside its first attempt.  One complete attempt counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meteolake.sinks.files import HIDDEN, Folder

COMPACTED = f"{HIDDEN}compacted"
Merge = Callable[[DataFrame], DataFrame]


def append_part(part: DataFrame, batch_id: int, path: str) -> None:
    """Append the part of micro-batch ``batch_id`` below ``path``."""
    part.write.mode("errorifexists").parquet(f"{path}/batch={int(batch_id)}/attempt={uuid.uuid4().hex[:12]}")


def _complete(folder: Folder, path: str) -> list[str]:
    """The folders in ``path`` that were written in full."""
    found = [x.getPath().toString() for x in folder.files.listStatus(folder.path(path))]
    return sorted(x for x in found if folder.files.exists(folder.path(f"{x}/_SUCCESS")))


def _newest_compaction(folder: Folder) -> tuple[int, str | None]:
    """The last batch that a complete compaction covers, and where it stands; (-1, None) without one."""
    root = f"{folder.root}/{COMPACTED}"
    found = _complete(folder, root) if folder.files.exists(folder.path(root)) else []
    return max(((int(x.rpartition("/")[2].split("-")[0]), x) for x in found), default=(-1, None))


def _parts(folder: Folder, covered: int) -> dict[int, str]:
    """Where the part of each batch after ``covered`` stands, by batch id."""
    names = [x.getPath().getName() for x in folder.files.listStatus(folder.path(folder.root))]
    batches = sorted(int(x.removeprefix("batch=")) for x in names if x.startswith("batch="))
    attempts = {batch: _complete(folder, f"{folder.root}/batch={batch}") for batch in batches if batch > covered}
    return {batch: found[0] for batch, found in attempts.items() if found}


def current_rows(spark: SparkSession, path: str, merge: Merge) -> DataFrame:
    """The newest compaction merged with all parts after it."""
    folder = Folder(spark, path)
    covered, compacted = _newest_compaction(folder)
    parts = list(_parts(folder, covered).values())
    if compacted and not parts:
        return spark.read.parquet(compacted)
    return merge(spark.read.parquet(*([compacted] if compacted else []), *parts))


def compact(spark: SparkSession, path: str, merge: Merge) -> int:
    """Store the current rows once, so that readers need no part before them; returns the last batch covered.

    The stream may go on meanwhile: only batches written in full are covered.  Old parts stay on disk.
    Returns -1 if no batch is complete.
    """
    folder = Folder(spark, path)
    covered, compacted = _newest_compaction(folder)
    parts = _parts(folder, covered)
    if not parts:
        return covered
    last = max(parts)
    merge(spark.read.parquet(*([compacted] if compacted else []), *parts.values())).write.parquet(
        f"{folder.root}/{COMPACTED}/{last:012d}-{uuid.uuid4().hex}")
    return last
