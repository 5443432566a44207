"""tripline: batch and streaming trip-logbook analytics on Spark.

Delivered vehicle logbooks (';'-separated files or already-split rows) flow through three
stored layers, bronze (raw text), silver (cleaned, by day) and gold (one summary row per
day), and a set of reports, checks and models reads those layers. Every job is a plain
Spark DataFrame plan; see README.md for the layout.
"""

__version__ = "0.1.0"
