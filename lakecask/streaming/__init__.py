"""Structured Streaming jobs: incremental bronze landing, continuous change merge,
run-day status and per-pull counts. Each keeps its progress in a checkpoint under
the shared folder and writes its sink idempotently per micro-batch, so a restart
neither skips nor double-applies input."""
