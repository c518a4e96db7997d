"""Structured Streaming: ordered file staging, message ingest and per-batch jobs."""
