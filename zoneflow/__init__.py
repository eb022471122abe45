"""zoneflow: Spark-first enrichment pipelines for sports results.

Biographies and event results move through landing, bronze, silver and gold
zones (typed ingest, text cleaning, number and flag parsing, deduplication),
are joined by athlete and summarised as grouped averages, either as batch jobs
or as Structured Streaming jobs over a results topic.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
