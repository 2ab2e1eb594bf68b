"""tablecraft: table ingest, maintenance, profiling and modelling jobs on Spark.

Every operator is a plain function that takes and returns DataFrames, so
jobs compose with ``DataFrame.transform``. Named end-to-end jobs live in
``tablecraft.plans``; each takes ``(spark, data_dir)`` and returns the result
DataFrame without collecting it.
"""

__all__ = ["functions", "models", "operators", "plans", "sources", "streaming"]
