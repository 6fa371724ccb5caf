"""DataFrame operators: enrichment, daily marts, reports, data checks and file inventories."""
