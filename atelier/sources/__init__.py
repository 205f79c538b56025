"""Inputs and outputs: Parquet snapshots, the catalog warehouse, CSV exports and JDBC."""
