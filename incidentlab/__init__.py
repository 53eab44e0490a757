"""Spark-native analytics for incident records: a place, a time and a category.

The package turns raw incident exports into clean, typed tables, derives
calendar, cyclical and spatial features, summarises counts and rates, finds
hotspots and activity patterns (k-means, DBSCAN, Ward), projects features with
PCA, scores requests against deployed cluster models in batch or as a stream,
and checks data drift.  Every job is a DataFrame plan; small fitted state
(centroids, bounds, vocabularies) is kept in Parquet tables.
"""

__all__ = ["session", "preset"]
