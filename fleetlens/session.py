"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall-clock arithmetic, ANSI mode, adaptive
# execution (partition coalescing and skew-join splitting at run time).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and stored tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is read from
    the session.  Only when it is unset and the master is local (tests, a
    laptop) is a fresh folder made and registered; on a cluster an unset
    setting is an error, since a machine-local folder would not be shared.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="fleetlens-")
        spark.sparkContext.setCheckpointDir(current)  # the setting itself is fixed once a session runs
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder under the work folder for one named job's outputs."""
    return f"{work_dir(spark)}/{name}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    import uuid
    return run_folder(spark, f"{name}-{uuid.uuid4().hex[:12]}")



# Applications whose Python workers have been sent this package.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fleetlens`` importable by the Python workers of this application.

    Steps that run Python on executors (pandas UDFs, ``mapInPandas``) unpickle
    functions of this package there.  On a cluster the package is deployed
    with the application (``spark-submit --py-files fleetlens.zip`` or an
    installed wheel), so nothing is done.  On a local master, whose Python
    workers start from their own working folder, the package is zipped once
    per application beside the process and sent with ``addPyFile``.
    """
    import shutil
    from pathlib import Path

    context = spark.sparkContext
    key = context.applicationId
    if key in _SHIPPED or not (context.master or "").startswith("local"):
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="fleetlens-py-")) / "fleetlens"
    context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
    _SHIPPED.add(key)
