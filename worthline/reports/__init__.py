"""Read-only reports over the snapshot tables."""
