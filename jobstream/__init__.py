"""Job-posting ingestion on Spark.

Reads crawled JSON feeds, publishes postings as keyed JSON messages on a topic,
decodes and validates those messages, and delivers them to an append-only
document store and a keyed search index, with a rejects table for bad input.
Everything is expressed with DataFrame and Structured Streaming primitives so
that Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
