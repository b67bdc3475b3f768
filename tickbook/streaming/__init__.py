"""Structured Streaming jobs: quote payload ingestion, the current quote per symbol, order settlement with
per-account state, and live portfolio valuation. Each job checkpoints its progress and writes its sinks
idempotently per micro-batch, so a restart from the checkpoint neither loses nor repeats output."""
