"""pricelab: daily price bars, direction labels, features, screens and models on Spark.

The library is a set of plain functions that take and return DataFrames. Job
functions in :mod:`pricelab.jobs` read the stored tables from a folder and run
one whole job each.
"""

__version__ = "0.1.0"
