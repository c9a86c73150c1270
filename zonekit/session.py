"""Spark session helpers and the shared work folder.

Jobs that must cut lineage or persist intermediate tables write under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must point
at shared storage; only a local session without it gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_local_root: str | None = None

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "zonekit") -> SparkSession:
    """A local session configured the way the library expects."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the folder already given to the
    context).  When neither is set and the master is local, a fresh folder is
    made and registered with the context; on a cluster an unset folder is an
    error, since a machine-local path would not be visible to the executors.
    """
    global _local_root
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or _local_root
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    _local_root = tempfile.mkdtemp(prefix="zonekit-")
    sc.setCheckpointDir(_local_root)
    return _local_root


_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``zonekit`` importable by Python workers, once per Spark context.

    Python code that runs on executors (the capture-file reader and audits)
    imports this package there.  The package is zipped on the driver and
    added with ``addPyFile``, as ``--py-files`` would do at submit time.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="zonekit-package-")
    archive = shutil.make_archive(os.path.join(staging, "zonekit"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _shipped.add(key)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that Spark would use for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [f.getPath().getName() for f in found]


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created under the checkpoint folder.

    Only paths inside the checkpoint folder are accepted, so a path that came
    from an argument or the data is never removed.
    """
    root = checkpoint_root(spark)
    if not path.startswith(root + "/"):
        raise ValueError(f"{path} is not a work folder of this job")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
