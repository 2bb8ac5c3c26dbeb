"""Readers and writers of the marketplace tables."""
from bazaarlens.sources.listings import (
    CATEGORY_LABELS_SCHEMA,
    KNN_PROBES_SCHEMA,
    LISTINGS_SCHEMA,
    read_category_labels,
    read_listings,
    read_probes,
    read_table,
    table_path,
)

__all__ = [
    "CATEGORY_LABELS_SCHEMA",
    "KNN_PROBES_SCHEMA",
    "LISTINGS_SCHEMA",
    "read_category_labels",
    "read_listings",
    "read_probes",
    "read_table",
    "table_path",
]
