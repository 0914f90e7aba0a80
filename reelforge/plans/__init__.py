"""Spark jobs, grouped by domain.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept
``out_dir``, which defaults to scratch space. Where a job can be expressed in SQL, a ``.sql`` file
of the same name alongside it holds the reference query, and the tests compare the two results.
"""
