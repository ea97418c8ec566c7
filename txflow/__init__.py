"""txflow: transaction-stream analytics on Spark DataFrames and Structured Streaming.

The library turns delimited transaction messages (as delivered by a topic reader)
into windowed account summaries, frequency maps and audits, tags and routes
messages between topics, and offers user-defined aggregates and sinks. Every
transform is a ``DataFrame -> DataFrame`` function, so one definition serves
batch tables and streams alike.
"""

__version__ = "0.1.0"
