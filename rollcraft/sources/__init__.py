"""Readers and writers: raw deliveries in, curated Parquet out."""
