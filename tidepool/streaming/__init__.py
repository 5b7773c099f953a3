"""Continuous ingestion with Structured Streaming.

Every job reads a file source (files land in a folder, or a glob), keeps its
progress in a checkpoint folder and writes through ``foreachBatch`` with
writes that give the same stored result when a batch is replayed after a
failure.  No watermark is used: late rows are never dropped.
"""
