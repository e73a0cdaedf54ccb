"""The snapshot jobs as restartable Structured Streaming queries.

Every job reads its table with the file stream source (fixed schema), keeps
its position and state in a checkpoint under its run folder, and writes each
micro-batch idempotently, so stopping and restarting it neither loses nor
repeats output.
"""

from geosnap.streaming.feed import current_markers_stream, fan_out_stream, run_snapshot_log
from geosnap.streaming.live import live_system, start_live_system
from geosnap.streaming.readings import ingest_readings_stream
from geosnap.streaming.sensors import device_state_stream, heartbeat_readings_stream
from geosnap.streaming.snapshots import (
    arrival_buffers_live,
    distinct_by_device_stream,
    finalize_windows,
    first_per_device_stream,
    read_messages_stream,
    snapshots_lenient_stream,
    snapshots_to_sinks,
    snapshots_typed_stream,
    start_snapshots,
)

__all__ = [
    "arrival_buffers_live",
    "current_markers_stream",
    "device_state_stream",
    "distinct_by_device_stream",
    "fan_out_stream",
    "finalize_windows",
    "first_per_device_stream",
    "heartbeat_readings_stream",
    "ingest_readings_stream",
    "live_system",
    "read_messages_stream",
    "run_snapshot_log",
    "snapshots_lenient_stream",
    "snapshots_to_sinks",
    "snapshots_typed_stream",
    "start_live_system",
    "start_snapshots",
]
