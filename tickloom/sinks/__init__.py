"""Idempotent sinks that make it safe to retry a batch."""
