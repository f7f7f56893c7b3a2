"""The classification pipeline, metrics and index descriptions."""
