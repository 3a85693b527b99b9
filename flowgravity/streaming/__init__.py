"""Structured Streaming jobs that ingest files from the input directory.

Each job processes the files that arrived since its last run, updates its tables in ``out_dir`` and returns them.
Given a ``Pace`` with a trigger interval, it runs continuously until its query is stopped.

Rows can arrive months late and must never be dropped, so a watermark could never evict state. State is
therefore stored in the output tables rather than in executor memory, and each micro-batch is pre-aggregated
map-side before any shuffle.
"""
