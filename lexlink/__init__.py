"""lexlink: word-frequency and link-popularity analytics on Spark DataFrames.

The library is a set of DataFrame -> DataFrame operators (``lexlink.operators``),
readers and writers for the raw line formats (``lexlink.sources``), column
expressions shared by both (``lexlink.functions``), ready-made batch jobs over a
folder of tables (``lexlink.plans``) and Structured Streaming versions of the
jobs that keep their results current (``lexlink.streaming``).
"""

__version__ = "0.1.0"
