"""Composed jobs: the medallion chain, batch enrichment and the registered queries."""
