"""Batch jobs that write their results to a caller-specified directory."""
