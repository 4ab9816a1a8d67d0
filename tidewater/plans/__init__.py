"""Whole jobs and ready-made queries over a data-set folder.

Every function here takes ``(spark, dataset)`` - a session and the folder that holds
the tables - and returns a DataFrame. Queries that store a result write it to a new
folder under the session's checkpoint root (``spark.checkpoint.dir``) and return the
stored copy. The ``*_SQL`` constants state the same results in plain SQL over the raw
tables registered as views; the test suite checks the queries against them.
"""
