"""Shared storage: scratch folders, and sets of Parquet tables that are committed together."""
