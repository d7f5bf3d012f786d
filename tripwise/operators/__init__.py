"""DataFrame -> DataFrame operators: windows, cleaning, enrichment, reports."""
