"""Operators that prepare text for training language models.

Each module holds one operator: it takes DataFrames, returns a DataFrame and
runs as Spark jobs whose tasks hold a bounded amount of data.  `queries` holds
the ready-made jobs over a folder of tables.  Nothing else in the library
imports this subpackage.
"""
