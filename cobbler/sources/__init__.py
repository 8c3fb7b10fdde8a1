"""Sources and sinks: the raw CSV zone, landed pages, the fact table, embeddings."""
