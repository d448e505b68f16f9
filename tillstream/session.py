"""Session settings and the shared scratch folder.

Jobs that write tables (histories, quarantine, checkpoints) put them under the
cluster's shared checkpoint folder, read from the session, so that a lost
executor or a restarted driver finds them again.  Only a local session with no
such folder configured gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", app_name: str = "tillstream", conf: dict | None = None
) -> SparkSession:
    """Create (or return) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_tasks(spark: SparkSession) -> None:
    """Let Spark list files in a few tasks per core from now on.

    By default it makes a task of every path, up to 10,000, which takes longer
    than listing them.  A file stream reads the session's setting for each
    micro-batch, so it can't be put back once the stream has started.
    """
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > most:
        spark.conf.set(LISTING_TASKS, str(most))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` or the context's checkpoint folder.  Only
    when neither is set and the master is local (a test or a laptop) does it
    create a temporary folder and register it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs keep their tables and "
            "stream checkpoints there"
        )
    local = tempfile.mkdtemp(prefix="tillstream-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tillstream/{name}-{uuid.uuid4().hex[:12]}"
