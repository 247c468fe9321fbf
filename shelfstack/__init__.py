"""shelfstack: retail inventory analytics on Spark.

Landing feeds are ingested to bronze with lineage, typed and deduplicated
into silver, conformed into a star-schema fact, rolled into daily stock
positions and monthly trends, checked for quality, tiered and compacted,
and a change-data-capture stream is turned into current stock, alerts and
windowed KPIs.  Everything is expressed with DataFrames, Spark SQL and
Structured Streaming so Catalyst plans the work.
"""

__version__ = "0.1.0"
