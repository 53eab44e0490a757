"""Structured Streaming jobs: ingest, scoring, request-log metrics and drift.

Each job reads arriving Parquet files, keeps its progress in a checkpoint
folder, and writes every micro-batch to a folder named by its batch id, so a
replayed batch overwrites its own output (idempotent) and a restart neither
loses nor repeats rows.  Aggregating jobs run in update mode; the final table
is the latest row per key across batches.
"""
