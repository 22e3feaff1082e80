"""labflow: laboratory-results analytics on Spark.

Loads and validates patients, studies and biomarker measurements, classifies
each measurement against its own reference range, links out-of-range results
to conditions and nutritional recommendations, and builds patient histories,
out-of-range reports, per-patient summaries and a fact table, in batch and on
Structured Streaming.
"""

__version__ = "0.1.0"
