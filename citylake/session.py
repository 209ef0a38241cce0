"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE coalesces small shuffle partitions and
# splits skewed ones; the session time zone is pinned so that timestamp_ntz
# conversions (file times, fetch dates) do not depend on the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages are parsed in Arrow batches; a few thousand pages keep a batch at
    # tens of megabytes even with long reviews.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def build_session(master: str | None = None, app_name: str = "citylake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; the UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_package_on_executors(spark)
    return spark


_SHIPPED: set[str] = set()


def _is_local(spark: SparkSession) -> bool:
    """Whether everything runs on this machine, in one process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def ensure_package_on_executors(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with a Python stage call this before they build it. In local mode workers
    see this process's path. Elsewhere the package is zipped and shipped with
    ``addPyFile``, as this machine's folders say nothing about other machines.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if not _is_local(spark):
        staging = tempfile.mkdtemp(prefix="citylake-zip-")
        sc.addPyFile(shutil.make_archive(os.path.join(staging, "citylake"), "zip", parent, "citylake"))
    elif parent not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
        os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [parent, os.environ.get("PYTHONPATH")]))
        sc.environment["PYTHONPATH"] = os.environ["PYTHONPATH"]
    _SHIPPED.add(sc.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and Spark runs in local mode, a fresh local folder is taken and
    registered as the checkpoint folder; on a cluster an unset folder is an error,
    because a machine-local path would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if sc.applicationId in _LOCAL_SHARED:
        return _LOCAL_SHARED[sc.applicationId]
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="citylake-")
    sc.setCheckpointDir(path + "/checkpoints")
    _LOCAL_SHARED[sc.applicationId] = path
    return path


_LOCAL_SHARED: dict[str, str] = {}


def new_run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder no earlier run used: ``<shared>/citylake/<job>/<run_id>``."""
    return f"{shared_dir(spark)}/citylake/{job}/{run_id or uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a new folder of the shared folder and
    read it back: the lineage is cut (a lost executor recomputes from the
    table), and later reads prune columns and push filters into the scan."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
