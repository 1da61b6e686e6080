"""Incremental processing: delivery upserts, streaming quarter totals, incremental mart refresh."""
