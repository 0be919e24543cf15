"""Jobs over a mart folder: the mart itself, loads, reports, checks and profiles.

Every job function named after what it computes takes ``(spark, root)``,
reads the tables stored under ``root`` and returns a DataFrame.
"""
