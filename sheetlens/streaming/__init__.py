"""Structured Streaming jobs: upserts, first-arrival dedup and running counts.

Each job reads a file stream, applies every micro-batch with
``foreachBatch`` and records progress in a checkpoint folder, so a stopped
job restarts where it left off.  Batch outputs are written to new folders
and committed by appending one line to a small log; a replayed batch that is
already in the log is skipped, which makes every apply exactly-once.
"""
