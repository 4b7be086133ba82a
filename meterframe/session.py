"""Session settings and the shared work folder.

Jobs that write tables (catalog updates, appended samples, stream outputs and
checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.  Each run
takes a fresh sub-folder, so concurrent or repeated runs never collide and no
job removes anything it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on or benefit from.  AQE re-plans joins at
# runtime from measured sizes (a small side becomes a broadcast only when its
# materialized size is under the threshold), splits skewed shuffle partitions
# and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Lists of series ids reach the scan one by one, not as the range they span.
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables; required on a cluster."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    master = spark.sparkContext.master
    if not root and master.startswith("local") and not master.startswith("local-cluster"):
        # One machine runs everything, so any of its folders is shared.
        root = tempfile.mkdtemp(prefix="meterframe-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a shared folder "
            "(for example on HDFS or object storage) before running jobs that write tables"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/meterframe/{purpose}-{uuid.uuid4().hex}"
