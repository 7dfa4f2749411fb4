"""regiostat: profile, segment and serve regional cooperative statistics on Spark.

The package turns scraped dashboard pages and table rows into clean province
and region tables, profiles them, segments regions with k-means, scores the
segments and answers the serving queries of a small read API. Every job is a
DataFrame plan: operators take DataFrames and column names and return
DataFrames, so they compose with ``DataFrame.transform``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
