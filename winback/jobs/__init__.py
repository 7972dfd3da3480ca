"""Named jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads the input tables under that folder (or tables Spark derives
from them) and returns its result as a DataFrame; jobs that maintain stored
tables write them under the session's shared checkpoint folder first.
"""
