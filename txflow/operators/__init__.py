"""DataFrame -> DataFrame operators: parsing, summaries, count maps, aggregates,
record binding, audits and the user-defined aggregate runner."""
