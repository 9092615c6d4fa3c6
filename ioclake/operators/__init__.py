"""DataFrame -> DataFrame operators of the enrichment pipeline."""
