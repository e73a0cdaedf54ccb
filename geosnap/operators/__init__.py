"""DataFrame -> DataFrame building blocks: parsing, windows, dedup, snapshots, state."""
