"""Reusable DataFrame operators: row choice, incremental loads, consolidation,
identity resolution, approximate summaries, ranking and calendar filling."""
