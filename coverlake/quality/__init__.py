"""Data quality: per-layer checks, table profiling, and duplicate and anomaly detection."""
