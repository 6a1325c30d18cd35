"""Readers and writers: checked table scans, the landing zone, manifests and the raw table."""
