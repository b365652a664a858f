"""lakewarden: refine raw data into bronze, silver and gold tables and keep it trustworthy.

The package runs on Spark's DataFrame API. It lands delivered files into
bronze, cleans them into silver, aggregates gold, profiles and validates
tables, detects drift, and answers lineage, catalog, metric and pipeline-run
questions as Spark queries over ordinary tables.
"""

__version__ = "0.1.0"
