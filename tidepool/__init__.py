"""tidepool: ocean-observation preparation and analysis on Spark.

Ship, float, satellite and model records become clean tables keyed by time,
latitude, longitude and depth; they are joined by station, time, nearest track
point and ocean region, summarised, validated, catalogued and ingested
incrementally.  Everything is expressed with DataFrames so that Catalyst plans
the work and executors do it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
