"""DataFrame -> DataFrame operators: ingest, enrichment, cleaning, quality audit and serving."""
