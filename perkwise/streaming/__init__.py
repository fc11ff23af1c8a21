"""Structured Streaming jobs.

Each job reads a table as a file stream, processes all available data and returns the resulting
state. Rerunning with the same `output_dir` resumes from the checkpoint there, so an interrupted
run causes no data loss or duplicates.

Late records are always accepted, which rules out watermarks, so Spark's state store is not used.
All state is persisted in tables alongside the checkpoint. These apply each micro-batch exactly
once, are readable by other jobs, and are sorted by key so that small batches avoid a full scan.
"""
