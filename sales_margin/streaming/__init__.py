"""Structured Streaming jobs that monitor a directory for new Parquet files.

None of them use a watermark, because sales can arrive months late and must still be counted.
"""
