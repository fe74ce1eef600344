"""The bronze layer: raw feeds, their declared schemas and ingestion."""
