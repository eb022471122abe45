"""DataFrame operators: joins and summaries, quality reports, medals, statistics."""
