"""Fixed schemas of the tables geosnap reads and the structures it builds.

Field names keep the wire format of the phones and the map (``nombre`` is the
device name, ``latitud``/``longitud`` the position in degrees and
``aceleracion`` the shake score).
"""

from pyspark.sql import types as T

DEVICE_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The published map feed has the same shape as the heartbeat message log.
MAP_FEED = DEVICE_MESSAGES

DEVICE_READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("latitud", T.DoubleType()),
        T.StructField("longitud", T.DoubleType()),
        T.StructField("aceleracion", T.DoubleType()),
    ]
)

SENSOR_EVENTS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("latitud", T.DoubleType()),
        T.StructField("longitud", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

GEOMETRY = T.StructType(
    [
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        T.StructField("type", T.StringType()),
    ]
)

PROPERTIES = T.StructType(
    [
        T.StructField("nombre", T.StringType()),
        T.StructField("aceleracion", T.DoubleType()),
    ]
)

FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("geometry", GEOMETRY),
        T.StructField("properties", PROPERTIES),
    ]
)

FEATURE_COLLECTION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(FEATURE)),
    ]
)

TABLES = {
    "device_messages": DEVICE_MESSAGES,
    "device_readings": DEVICE_READINGS,
    "sensor_events": SENSOR_EVENTS,
    "map_feed": MAP_FEED,
}
