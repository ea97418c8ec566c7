"""Training-data operators: quality, toxicity, de-duplication, search, mixing,
packing, chat threads and token files, all as Spark jobs over document tables.

Each module holds one operator with its own parameters; :mod:`txflow.llm.queries`
applies them to a folder of tables. Nothing else in the package imports this one.
"""
