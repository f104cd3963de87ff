"""odflow: origin-destination analytics for bike-share hires on Apache Spark.

Cleans hire and station tables, counts rides per directed station pair, measures
the WGS-84 ellipsoidal distance between stations, and writes the results as
single-file text reports. Every step is a ``DataFrame -> DataFrame`` transform
that Spark plans and runs at scale; see ``odflow.plans`` for the assembled
reports and jobs and ``odflow.streaming`` for their incremental versions.
"""

__version__ = "0.1.0"

__all__ = ["cli", "functions", "operators", "plans", "schemas", "sources", "streaming", "workspace"]
