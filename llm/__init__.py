"""Operators that prepare text for training language models, each as Spark jobs.

Every module holds one operator: functions from DataFrames to DataFrames, and the
query that applies it to a warehouse folder. ``textarrays`` has the byte and word
arithmetic the Arrow-based operators share; ``tables`` reads and stores tables.
"""
