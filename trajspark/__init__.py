"""Spark-native spatio-temporal analytics for moving-object (taxi GPS) data.

The library parses raw GPS lines, assigns each sample to a quadtree cell, lays
samples out as time-ordered blocks per (cell, car hash), and answers point,
range and space-time window queries by pruning blocks and refining samples.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
