"""cobbler: a PySpark engine for retail shoe-catalog data.

It turns fetched store pages into product records, cleans and deduplicates them
per store profile, gates publication on data-quality suites, builds a
date-partitioned daily fact table and backfills text embeddings.  Every job is a
composition of DataFrame transforms; Python runs inside tasks only where HTML
must be parsed or a pluggable embedder must be called.
"""

__version__ = "0.1.0"
