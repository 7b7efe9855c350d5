"""Roomtone measures the sentiment of a chat community with Spark.

Chat events are published to a topic, scored against a lexicon, stored in daily partitions and
aggregated into charts and moderation reports. ``python -m roomtone --help`` lists the jobs.
"""

__version__ = "0.1.0"
