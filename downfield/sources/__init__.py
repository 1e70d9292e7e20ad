"""Readers for source tables, and storage for snapshots, exports and upsertable tables."""
