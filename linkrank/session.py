"""Session helpers: where checkpoints and intermediate tables live.

Both go to the folder named by ``spark.checkpoint.dir``. Where the session
names none, a folder inside its SQL warehouse is used, which every executor
reaches as well; the rule is the same on a laptop and on a cluster.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/linkrank-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path beside the checkpoints, for tables a job writes."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linkrank-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table beside the checkpoints and read it back.

    Later reads skip columns they do not need, survive lost executors, and
    join as plain scans, which adaptive execution can split on hot keys.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


ADAPTIVE = "spark.sql.adaptive.enabled"
_static_lock = threading.Lock()
_static_users: dict[str, tuple[int, str]] = {}


@contextmanager
def planned_without_adaptive(spark: SparkSession) -> Iterator[None]:
    """Plan (and run) the enclosed actions without adaptive execution.

    A checkpoint planned adaptively reports no partitioning, so every later
    join on its key would shuffle it again; planned statically it keeps
    the hash partitioning of its plan. Threads may overlap: the setting comes
    back when the last of them leaves.
    """
    session = spark._jsparkSession.sessionUUID()
    with _static_lock:
        users, before = _static_users.get(session, (0, ""))
        if not users:
            before = spark.conf.get(ADAPTIVE)
            spark.conf.set(ADAPTIVE, "false")
        _static_users[session] = (users + 1, before)
    try:
        yield
    finally:
        with _static_lock:
            users, before = _static_users.pop(session)
            if users > 1:
                _static_users[session] = (users - 1, before)
            else:
                spark.conf.set(ADAPTIVE, before)


def materialize(df: DataFrame, reliable: bool = True) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With ``reliable`` the rows go to the checkpoint directory, so a lost
    executor costs no recomputation from the source; the hash partitioning
    and ordering of ``df`` are kept, so co-partitioned joins stay
    shuffle-free. Otherwise the rows are cached in memory and on disk
    (which also keeps the partitioning), and a lost block is recomputed
    from the lineage.
    """
    if reliable:
        spark = df.sparkSession
        checkpoint_dir(spark)
        with planned_without_adaptive(spark):
            # Writing a checkpoint recomputes its input unless that input is
            # cached, so the rows are cached for the two passes and released
            # once the checkpoint files are written.
            cached = df.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                return cached.checkpoint(eager=True)
            finally:
                cached.unpersist()
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def default_partitions(spark: SparkSession) -> int:
    """Partitions for the rank state: the session's shuffle partition count.

    Using the same count as every aggregation shuffle keeps the page table,
    the edge table and each round's sums co-partitioned.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
