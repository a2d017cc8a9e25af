"""keyflow: keyed event logs and changelog tables as Spark DataFrames.

Operators are plain functions over DataFrames (``keyflow.operators``,
``keyflow.functions``, ``keyflow.sources``); ``keyflow.plans`` composes them
into the batch jobs and ``keyflow.streaming`` into Structured Streaming jobs.
"""
