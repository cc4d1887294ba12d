"""Structured Streaming: keep history, quarantine, raw audit and the sector mart
current as landing files arrive, with progress in a checkpoint."""
