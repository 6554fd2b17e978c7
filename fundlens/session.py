"""Session settings and shared work folders.

Jobs that cut lineage or publish intermediate tables write under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that setting must point
at storage every executor can reach; only a local-mode session without it gets
a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a job session should carry: adaptive execution re-plans joins and
#: splits skewed shuffle partitions at runtime, even where an aggregation on the
#: same key follows and costs another shuffle for it; NTZ timestamps make the
#: time zone irrelevant, UTC keeps any zoned conversion fixed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


#: Target bytes per shuffle or scan partition: large enough that 100 TB is a few
#: hundred thousand scan tasks rather than millions, small enough to sort in memory.
PARTITION_BYTES = 256 * 1024 * 1024

#: Most shuffle partitions to start from. Every map task writes a block for
#: every shuffle partition, so the block count grows with their product; past
#: this, larger partitions (which spill while sorting) are cheaper than more.
MAX_SHUFFLE_PARTITIONS = 100_000


def sizing_conf(
    input_bytes: int,
    total_cores: int,
    partition_bytes: int = PARTITION_BYTES,
    max_shuffle_partitions: int = MAX_SHUFFLE_PARTITIONS,
) -> dict[str, str]:
    """Partition settings for a job reading about ``input_bytes`` on ``total_cores``.

    Scans split files into ``partition_bytes`` pieces. Shuffles start with
    enough partitions for the whole input at that size, at least two per core
    and at most ``max_shuffle_partitions`` (unless two per core is more).
    Adaptive execution then coalesces them to ``partition_bytes`` after
    measuring each stage, and splits skewed ones.
    """
    if input_bytes < 0 or total_cores < 1 or partition_bytes < 1:
        raise ValueError("input_bytes must be >= 0, total_cores and partition_bytes >= 1")
    shuffle = max(2 * total_cores, min(-(-input_bytes // partition_bytes), max_shuffle_partitions))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.default.parallelism": str(2 * total_cores),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session is local, a private scratch folder is
    created and registered; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="fundlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fundlens/{name}/{uuid.uuid4().hex}"
