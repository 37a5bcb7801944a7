"""Load and report hospital capacity and quality data with Spark.

`wardline` loads weekly capacity feeds and monthly quality snapshots into four
stored tables (hospital, weekly, quality, geo), skipping keys it already holds,
cleaning sentinel values, setting bad rows aside and auditing every file, and
computes the trailing-window capacity report and related profiles as Spark
DataFrames.
"""

__version__ = "0.1.0"
