"""tidewater: batch and streaming data jobs written as PySpark DataFrame and SQL plans.

Sub-packages:

* ``functions``  - column expressions (text, numbers, dates, nested values, SQL functions)
* ``operators``  - DataFrame -> DataFrame transforms (parsing, cleaning, joins, aggregates, ordering)
* ``sources``    - readers and writers (files, catalog tables, JDBC databases, external connectors)
* ``plans``      - complete jobs built from the operators (sales, marks, history, landing ingest, REST)
* ``streaming``  - Structured Streaming sources, stateful queries and replay-safe sinks

Every job takes its inputs as DataFrames or paths and returns a DataFrame; nothing is
collected to the driver.
"""

__version__ = "0.1.0"
