"""quarry: Spark-native jobs for game-event KPIs, demand models and image tables.

The package is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions plus stock ``pyspark.ml`` stages:

* ``functions``  column expressions (event codec, tensor maths, formatting)
* ``sources``    readers and writers (message streams, CSV, file listings, warehouse)
* ``operators``  table-level transformations, batch or streaming
* ``streaming``  long-running Structured Streaming queries and their sinks
* ``plans``      end-to-end jobs that read a folder of tables and return a result
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
