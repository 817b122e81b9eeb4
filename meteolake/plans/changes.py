"""Changes to some partitions of a stored table, whole even if the job that makes them stops.

A change's rows are stored in full before they replace any partition.  If the job stops while partitions
are being replaced, the next change starts by putting those stored rows in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from meteolake.sinks.files import Folder


def new_change(root: str, stamp: dt.datetime) -> str:
    """A folder for one change below ``root``; the names of changes sort by time."""
    return f"{root}/{stamp:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex}"


def put_in_place(spark: SparkSession, change: str, replace: Callable[[str], None]) -> None:
    """Hand the change's stored rows to ``replace``, and note that it is done."""
    replace(f"{change}/rows")
    spark.range(1).write.parquet(f"{change}/done")


def finish_stopped_changes(spark: SparkSession, root: str, replace: Callable[[str], None]) -> None:
    """Put changes in place that were stored in full below ``root`` but not noted as done."""
    folder = Folder(spark, root)
    complete = lambda path: folder.files.exists(folder.path(f"{path}/_SUCCESS"))
    if folder.files.exists(folder.path(folder.root)):
        for change in sorted(x.getPath().toString() for x in folder.files.listStatus(folder.path(folder.root))):
            if complete(f"{change}/rows") and not complete(f"{change}/done"):
                put_in_place(spark, change, replace)
