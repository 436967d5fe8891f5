"""Structured Streaming jobs that keep the warehouse current as deliveries arrive."""
