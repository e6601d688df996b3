"""stridelake: endurance-training analytics on Spark.

Activity files and sleep documents are ingested incrementally and without
duplicates into activity, lap, sample and sleep tables; the reports compute
time in heart-rate zones, zone-weighted training load (zTRIMP), daily stress
adjusted for perceived effort, weekly running volume by speed zone, period
key figures and recovery views. Everything is a DataFrame plan that Spark
optimises and distributes.
"""

__all__ = ["session", "schemas"]
