"""trialstar: a Spark-native star-schema pipeline for clinical-study registry records.

Landed registry pages (nested study records, some stored as JSON text) are
normalized into nine append-only staging tables with deterministic surrogate
keys; committed staging batches are modelled into five dimensions, four
incrementally loaded link facts and a periodic study snapshot; declarative
data-quality rules check the marts.  Every job is a DataFrame plan: no row
passes through the Spark driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
