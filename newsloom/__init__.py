"""newsloom: load and search a feed of annotated news articles with Spark.

The feed publishes one tab-separated text file per fifteen-minute slot and language
stream. Each line describes one article: its themes, people, organisations, places,
quotations, amounts, tone and content-dimension scores. This package

* reads the published file lists and plans which archives to fetch,
* decodes feed lines into a typed, nested article table with native Spark expressions,
* appends articles to a Parquet lake partitioned by stream and day, as a batch job with
  a per-file ledger or as a Structured Streaming job,
* searches and summarises the articles.

Every public function takes and returns DataFrames, or takes the session plus paths.
"""

__all__ = ["functions", "operators", "plans", "schemas", "sources", "streaming"]
