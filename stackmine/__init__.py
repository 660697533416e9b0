"""stackmine: profiling and mining of Infrastructure-as-Code corpora on Spark.

Every public function takes and returns Spark DataFrames (or a SparkSession and
a folder of Parquet tables), so the work stays on the cluster and Catalyst plans
it end to end.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
