"""Streaming and incremental jobs: tables kept current as rows arrive.

Structured Streaming jobs read a landing folder of Parquet files, keep their
state in the checkpoint folder, and write each micro-batch to a batch log
whose latest version per key is the current table.
"""
