"""Batch jobs that read from input locations and write their outputs to storage."""
