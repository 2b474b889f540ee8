"""staffscope: workforce analytics on Spark.

Jobs live in ``staffscope.plans`` (one function per report, each taking a
session and the folder of input tables); the building blocks they compose
are in ``staffscope.operators`` (DataFrame to DataFrame),
``staffscope.functions`` (column expressions), ``staffscope.sources``
(inputs, the CSV line parser, table writes) and ``staffscope.streaming``
(survey ingestion).
"""
