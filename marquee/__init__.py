"""marquee: ratings analytics, recommendation and tabular learning on Spark.

Every public function takes DataFrames (or a SparkSession and a folder of
Parquet tables) and returns DataFrames.  Heavy lifting stays inside Spark SQL,
MLlib and Structured Streaming; Python code only builds plans.
"""

__version__ = "0.1.0"
