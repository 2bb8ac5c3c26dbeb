"""Incremental ingest of newly arriving listing export files."""

from bazaarlens.streaming.ingest import listing_stream, start_prepared_ingest

__all__ = ["listing_stream", "start_prepared_ingest"]
