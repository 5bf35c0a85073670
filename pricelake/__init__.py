"""pricelake: a Spark-native lake for market price bars.

Raw bars land in a bronze table, are projected to a silver closing-price
series and enriched with rolling features in a gold table; each tier can be
mirrored into a SQL database over JDBC.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.

Sub-packages:

* ``sources``   - readers for landed files and tier tables
* ``functions`` - column expressions (cleaning, time buckets, request grammar)
* ``operators`` - DataFrame -> DataFrame transformations
* ``plans``     - table-level jobs with sinks (lake, SQL mirror, flows)
* ``streaming`` - Structured Streaming versions of the ingest and tick jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
