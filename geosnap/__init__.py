"""geosnap: device telemetry to GeoJSON map snapshots on Spark.

Phones report a name, a position and a shake score every 50 ms. geosnap turns
those heartbeats (as raw JSON messages, typed readings or raw sensor events)
into one GeoJSON ``FeatureCollection`` per short time window, keeping one
reading per device and window, and styles published snapshots as map markers.

Every job is a DataFrame plan, so the same code runs over a replayed log
(batch) and over a live log (Structured Streaming).

Packages:

* ``geosnap.functions`` - column expressions (parsing, windows, GeoJSON, styling).
* ``geosnap.operators`` - DataFrame -> DataFrame building blocks.
* ``geosnap.sources``   - fixed-schema readers and the sinks jobs write to.
* ``geosnap.plans``     - composed batch jobs over a folder of tables.
* ``geosnap.streaming`` - the same jobs as restartable streaming queries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
