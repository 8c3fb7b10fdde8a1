"""Jobs: cleaning, quality, the daily fact, the embedding backfill and extraction."""
