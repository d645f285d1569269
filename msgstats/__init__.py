"""msgstats: word statistics and quality jobs for labelled text messages on Spark.

Every public operator is a function from DataFrames to a DataFrame. The caller owns
the SparkSession; nothing runs at import time and no corpus rows pass through the
Spark driver.
"""

__version__ = "0.1.0"
