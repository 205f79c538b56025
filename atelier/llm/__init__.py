"""Preparing training data for language models: quality, language, near duplicates,
benchmark leaks, main text of web pages, chat formatting, tokens and shards.

Each module holds one operator; :mod:`atelier.llm.jobs` applies them to a
folder of tables.  Nothing else in the library imports this package.
"""
