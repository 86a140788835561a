"""Where jobs keep state: the session's checkpoint folder.

Lineage cuts, streaming checkpoints and written round-trip tables go under the
folder the cluster names in ``spark.checkpoint.dir``. The library reads that
setting from the session; only a local-mode session without one (tests, a
laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortqc-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run of ``name``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/cohortqc-{name}-{uuid.uuid4().hex}"


def settle(df):
    """Write ``df`` as a Parquet table in the checkpoint folder and continue from the written copy.

    Used for the small tables many branches of a plan reuse (matches, file
    lists): they are computed once, their lineage is cut, a lost executor
    re-reads them instead of recomputing them, and the planner sees their real
    size. (A reliable ``checkpoint()`` of an unpersisted Dataset would compute
    it twice: once for the eager count and once to write it.)
    """
    spark = df.sparkSession
    path = scratch_path(spark, "settled")
    df.write.parquet(path)
    return spark.read.parquet(path)


def join_small(big, small, on, how: str = "inner"):
    """Join ``big`` to a side expected to be small (one row per group, file or sample).

    The small side is written first, so the planner knows its true size and broadcasts it
    if that is below Spark's own threshold. Callers cut ``big`` to the columns they need.
    """
    return big.join(settle(small), on, how)
