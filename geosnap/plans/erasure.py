"""Erasing people from everything that is stored, when they ask for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geosnap.operators import erasure
from geosnap.session import run_dir
from geosnap.sources import sinks, tables

ERASERS = {
    "device_messages": erasure.erased_messages,
    "device_readings": erasure.erased_readings,
    "sensor_events": erasure.erased_events,
    "map_feed": erasure.erased_snapshots,
}


def erase_devices(spark: SparkSession, tables_dir: str, names: Sequence[str] = ("demo",),
                  out_dir: str | None = None) -> DataFrame:
    """Write all four tables anew without the people of the given names; the stored tables stay as they are.

    The new tables lie in ``out_dir`` under their own names, so that any job can
    read them from there. Returns one row per table: table_name, rows_before,
    rows_removed, rows_changed (snapshots that lost features) and
    features_removed. Erasing the same names again removes nothing. Each table
    is read once (sensor events twice) and counted while it is written.
    """
    out = out_dir or run_dir(spark, "erase_devices")
    report = []
    for name, erase in ERASERS.items():
        stored = tables.read_table(spark, tables_dir, name)
        marked = erase(tables.spread(stored), names)
        lost = F.col("lost") if "lost" in marked.columns else F.lit(0)
        seen = Observation(name)
        marked = marked.observe(
            seen,
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if("erased").alias("rows_removed"),
            F.count_if(lost > 0).alias("rows_changed"),
            F.coalesce(F.sum(lost), F.lit(0)).alias("features_removed"),
        )
        sinks.write_table(marked.where(~F.col("erased")).select(stored.columns), tables.table_path(out, name))
        counts = seen.get
        report.append((name, *(counts[c] for c in ("rows_before", "rows_removed", "rows_changed", "features_removed"))))
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint, features_removed bigint"
    )
