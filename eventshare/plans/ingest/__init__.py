"""Data ingestion, restore, repair and incremental updates."""
