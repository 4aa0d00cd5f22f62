"""Per-series and per-group operators built from DataFrame windows and aggregates."""
