"""tripflow: taxi and for-hire trip analytics on Apache Spark.

The package ingests monthly trip files, a message topic and a paged JSON feed;
stages, deduplicates and enriches trips into a star schema; reports revenue and
usage; and checks data quality.  Every transformation is a function from
DataFrames to a DataFrame, so Catalyst sees one lazy plan and chooses the
physical strategy; writers live apart from transformations.
"""

__all__ = ["functions", "sources", "operators", "sinks", "quality", "plans", "streaming"]
