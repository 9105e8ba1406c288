"""tierline: layered (bronze / silver / gold) batch and streaming jobs on Spark.

The package turns raw sales lines, a movie platform's relational tables and a
shop's document collections into cleaned, versioned tables and reports. Every
job is a DataFrame plan; reads and writes stay at the edges.

Subpackages:

* ``sources``   - readers and writers: Parquet, CSV, JSON documents, JDBC and
                  versioned Parquet snapshot tables.
* ``functions`` - column expressions used by the cleaning steps.
* ``operators`` - DataFrame -> DataFrame transforms: reports, changes,
                  integrity checks, movie and shop analytics, profiling.
* ``plans``     - whole jobs that read given tables, write layers and return
                  a result DataFrame; each takes ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and report jobs.
* ``cli``       - runs one job from the command line (``spark-submit``).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
