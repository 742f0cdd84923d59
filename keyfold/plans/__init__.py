"""Whole jobs over a folder of tables.

Every job takes ``(spark, folder)`` (plus optional parameters), reads the
tables it needs from ``folder`` with their declared schemas, and returns a
DataFrame. Jobs that store results write them under the shared work folder
(``spark.checkpoint.dir``) unless given an output path.
"""
