"""Column expressions: all built-in Spark functions, evaluated in the JVM."""

from geosnap.functions.geojson import (
    encodable,
    feature_collection,
    point_feature,
    snapshot_features,
    to_geojson,
    typed_point_feature,
)
from geosnap.functions.parsing import LENIENT, PROFILES, TYPED
from geosnap.functions.sensors import shake_intensity
from geosnap.functions.windows import window_end, window_start

__all__ = [
    "LENIENT",
    "PROFILES",
    "TYPED",
    "encodable",
    "feature_collection",
    "point_feature",
    "shake_intensity",
    "snapshot_features",
    "to_geojson",
    "typed_point_feature",
    "window_end",
    "window_start",
]
