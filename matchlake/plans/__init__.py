"""Batch jobs. Each takes its inputs, its destinations and a single run timestamp, and is safe to rerun."""
