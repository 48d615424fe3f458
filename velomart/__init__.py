"""velomart: a bike-share star-schema warehouse built from composable Spark operators.

Raw CSV exports land in a bronze layer of all-text tables, are typed into a silver
layer, and are modelled as five dimensions and two facts (gold).  Reports, data
quality checks, streaming jobs and station/rider analytics are plain
``DataFrame -> DataFrame`` functions that run on stock Apache Spark.
"""

__version__ = "0.1.0"
