"""Spark-native analytics for bus-fleet telemetry.

Raw fleet snapshots (JSON from an HTTP feed or a message topic) are landed in a
layered Parquet lake -- raw, clean (deduplicated) and analytic marts -- and turned
into positions inside a region, segment and rolling speeds, approximate headways,
grid densities and the accessible share of the fleet.

Every operator is a ``DataFrame -> DataFrame`` function built from native Spark
expressions; only ``sources``, ``plans`` and ``streaming`` read or write storage.
"""

__version__ = "0.1.0"
