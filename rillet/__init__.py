"""rillet: Spark-native analytics for equipment telemetry and event streams.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregations, so it runs the same on a laptop
and on a large cluster.  Arrival order and processing time are ordinary
columns, which makes every job replayable in batch and checkable against SQL.
"""

__version__ = "0.1.0"
