"""Scalar functions over raw phone sensor events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geosnap.functions.common import col_of

MOTION = "motion"
GPS = "gps"
CONNECT = "connect"
END = "end"
KINDS = (MOTION, GPS, CONNECT, END)


def shake_intensity(x: Column | str, y: Column | str, z: Column | str) -> Column:
    """Mean of the squared axis accelerations, ``(x² + y² + z²) / 3``.

    There is no square root. A null axis counts as 0, so a motion event with
    all axes null scores 0.0.
    """
    zero = F.lit(0.0)
    ax, ay, az = (F.coalesce(col_of(c).cast("double"), zero) for c in (x, y, z))
    return (ax * ax + ay * ay + az * az) / F.lit(3.0)
