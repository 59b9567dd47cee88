"""Jobs that combine operators with storage: ingestion, summarising, reporting."""
