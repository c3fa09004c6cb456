"""Structured Streaming jobs for vehicle telemetry."""
