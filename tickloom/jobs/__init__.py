"""Batch jobs that write data: curated tables, catalog registration, maintenance and end-to-end runs."""
