"""Structured Streaming jobs over the landing feed.

The feed arrives as Parquet files in a landing folder, one file per
delivered feed file, taken oldest first. Streams keep their progress in a
checkpoint folder, so a restart resumes without loss. No watermark is used:
no sale is dropped for being late.
"""
