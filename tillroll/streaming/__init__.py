"""Structured Streaming jobs: continuous cleaning, monthly KPIs and export ingestion.

Each job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off, and writes through an exactly-once path: the Parquet file
sink (which records committed files in its metadata log) or per-attempt
folders with a commit record (readers use only committed attempts).  Nothing is
ever deleted or overwritten.
"""
