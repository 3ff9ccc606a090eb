"""Table jobs: cleaning, building, enrichment, validation, curation and reports."""
