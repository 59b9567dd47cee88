"""fleetpulse: bus-location analytics on Spark.

Landed vehicle-monitoring polls become an append-only location history; the history
becomes one summary row per journey (time, geodesic distance, speed); the summaries
roll up into hourly reports. Every step is a DataFrame transformation, so Catalyst
plans it and the same code runs on a laptop or a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
