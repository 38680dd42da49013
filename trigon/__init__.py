"""trigon: triangle analytics on large friendship graphs, written as Spark DataFrame jobs.

Every public function takes DataFrames (or a SparkSession and paths) and returns a lazy
DataFrame; no rows pass through the Python driver. The package is organised as:

- ``trigon.sources``: reading edge lists from text and tables.
- ``trigon.functions``: column expressions (id parsing, rank order, text clean-up).
- ``trigon.operators``: graph preparation, triangle listing and counting, cliques, trusses,
  communities, metrics, approximations, member and change-feed analytics.
- ``trigon.plans``: end-to-end jobs: exports, ingestion, the flagship counts.
- ``trigon.streaming``: Structured Streaming jobs over the friendship change feed.
"""

__version__ = "0.1.0"
