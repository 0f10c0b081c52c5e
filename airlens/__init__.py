"""airlens: air-quality analytics on Spark.

The library turns raw air-quality feeds into validated readings, city and
sensor-series aggregates, serving tables and coverage reports.  Every job is a
function from DataFrames to a DataFrame; reading and writing sit at the edges
(``airlens.sources`` and ``airlens.sinks``) and the clock is always an argument.

Layout:

* ``airlens.schemas``    declared schemas of every table and payload
* ``airlens.functions``  column expressions shared by the operators
* ``airlens.sources``    readers for tables, queue batches and stored API payloads
* ``airlens.operators``  DataFrame -> DataFrame building blocks
* ``airlens.sinks``      table, snapshot, CSV and keyed-record writers
* ``airlens.streaming``  Structured Streaming versions of the live jobs
* ``airlens.plans``      end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
