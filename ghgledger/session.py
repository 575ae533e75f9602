"""Session helpers: building a session, the shared work folder and lineage cuts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings this package relies on.  Adaptive execution re-plans joins from runtime
# sizes (turning a small side into a broadcast) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WORK_DIR_CONF = "ghgledger.work.dir"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "ghgledger",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is applied only when the session has none; on a cluster
    it should be a shared folder (``spark.checkpoint.dir``).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not get_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from ``spark.checkpoint.dir`` or the context."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder; in local mode one is created when unset.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (a shared
    file system); a machine-local folder is only chosen for ``local[...]`` runs.
    """
    found = get_checkpoint_dir(spark)
    if found:
        return found
    try:
        master = spark.sparkContext.master
    except Exception:
        return None
    if master.startswith("local"):
        import tempfile
        folder = tempfile.mkdtemp(prefix="ghgledger-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return get_checkpoint_dir(spark)
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables.

    Uses ``ghgledger.work.dir`` when set, else a folder beside the checkpoints.
    Every call gets its own sub-folder, so concurrent or repeated runs never
    overwrite each other.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or ensure_checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or " + WORK_DIR_CONF)
    return f"{base.rstrip('/')}/ghgledger/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    Used inside iterative jobs so each round's plan stays short and a lost
    executor does not force a recomputation of all earlier rounds.
    """
    if ensure_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    # Without a checkpoint folder the data is still cached; lineage remains
    # available for recomputation after executor loss.
    df = df.persist()
    df.count()
    return df


BROADCAST_LIMITS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")


def _bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@contextmanager
def small_broadcasts(spark: SparkSession, limit: str = "256k") -> Iterator[None]:
    """Within the block Spark broadcasts only tables up to ``limit`` (-1: none), and those marked for it.

    Spark's own limit holds for a single join.  A job of many joins would send tables that grow with
    the data through the driver again and again, each just below that limit.  A lower limit of the session stays.
    """
    general, adaptive = BROADCAST_LIMITS
    # The second has no value of its own unless it is set.
    before = {general: spark.conf.get(general), adaptive: spark.conf.get(adaptive, None)}
    for key, value in before.items():
        if value is not None and _bytes(value) > _bytes(limit):
            spark.conf.set(key, limit)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is not None:
                spark.conf.set(key, value)
