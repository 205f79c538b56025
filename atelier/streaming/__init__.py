"""Structured Streaming jobs: the fact load, the mart, monthly revenue, daily counts and file staging.

Every job writes through ``foreachBatch`` with writes that are idempotent per
batch (keyed anti-joins or partition overwrites by batch id), and keeps its
progress in a checkpoint folder, so a restarted query neither repeats nor
skips input.
"""

__all__ = []
