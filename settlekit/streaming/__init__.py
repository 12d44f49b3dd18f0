"""Structured Streaming jobs over the fact tables.

Each job reads its tables as file streams with their declared schema, keeps
its progress in a checkpoint folder (so a restart continues where it stopped
without counting anything twice) and keeps a parquet table current.
"""
