"""DataFrame operators: cleaning, enrichment, summaries, reports, checks and models."""
