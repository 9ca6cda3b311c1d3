"""Session helpers and the shared work folder.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  When a session has none, as in local tests, one
is set below the SQL warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_WORK_SUBDIR = "ledgerflow"

#: What one task gets from a shuffle of a large table, in rows, and in bytes if adaptive execution merges small parts.
TASK_ROWS, TASK_BYTES = 1_000_000, "8m"


@contextmanager
def enough_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffles of up to ``rows`` rows go to as many tasks as they need, however few the session has set.

    So a larger table takes more tasks, not more memory in each.  This holds for what runs inside, not
    for frames that are built here and run later.  The session's own settings are back afterwards.
    """
    tasks = -(-rows // TASK_ROWS)
    settings = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES}
    before = {name: spark.conf.get(name) for name in settings}
    if tasks <= int(before["spark.sql.shuffle.partitions"]):
        yield
        return
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If the session names none, it is the context's checkpoint folder, which is then set below the
    warehouse folder.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        context.setCheckpointDir(named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return (named or context.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/{_WORK_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"
