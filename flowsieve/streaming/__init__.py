"""Structured Streaming versions of capture ingest, per-minute counts, the running
confusion matrix and model scoring."""
