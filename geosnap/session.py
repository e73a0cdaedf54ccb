"""Session settings geosnap relies on, and where its jobs keep their output.

Two things are needed from a session:

* ``spark.sql.variant.allowDuplicateKeys=true``: heartbeat messages may
  repeat a key, and the last value must win. Without it Spark's JSON parser
  rejects such objects.
* a shared folder for job output, checkpoints and written tables: the
  folder the cluster names in ``spark.checkpoint.dir``. geosnap never falls
  back to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

JSON_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the parsers need (idempotent)."""
    if spark.conf.get(JSON_DUPLICATE_KEYS_CONF, "false") != "true":
        spark.conf.set(JSON_DUPLICATE_KEYS_CONF, "true")
    return spark


def build_session(
    master: str | None = None, app_name: str = "geosnap", conf: dict[str, str] | None = None
) -> SparkSession:
    """Create or get a session with the settings geosnap expects.

    ``conf`` holds extra settings, for example ``{"spark.checkpoint.dir": path}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        JSON_DUPLICATE_KEYS_CONF: "true",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the session names none, geosnap uses a ``geosnap`` folder inside the
    session's warehouse folder (where Spark keeps its own tables, shared on a
    cluster) and makes it the checkpoint folder too, so ``checkpoint()``
    works. It never falls back to a machine-local temporary folder.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/geosnap-shared"
        spark.conf.set(CHECKPOINT_DIR_CONF, path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/geosnap/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


SHIPPED_CONF = "spark.geosnap.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Make the geosnap package importable by Python workers (for the Python operators).

    On a cluster geosnap is normally installed on every executor. In case it is
    not, a zip of the package is added with ``addPyFile`` once per application;
    Spark sends it from the driver to every executor, wherever the shared folder is.
    """
    if spark.conf.get(SHIPPED_CONF, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    # The driver serves the file for as long as the application runs.
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="geosnap-")), f"geosnap-{uuid.uuid4().hex[:12]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(SHIPPED_CONF, "true")
