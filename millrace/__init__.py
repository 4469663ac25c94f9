"""millrace: an ETL and analytics toolkit built on Spark DataFrames.

It moves retail data between databases, files and partitioned tables, parses
and cleans logs and messy records, joins, aggregates and ranks tables, and
filters and routes event streams.  Every job is a Spark plan: DataFrame
transforms that Catalyst optimises, with Python used only for small helpers.

Subpackages:

* ``sources``   -- table loading, file formats, catalog tables, JDBC transfer
* ``functions`` -- column expressions: dates, text, URLs, log lines, records
* ``operators`` -- relational building blocks: dedupe, set ops, ranking, layout
* ``plans``     -- end-to-end jobs over the store, log, ad and collector tables
* ``streaming`` -- Structured Streaming ingest, routing and export jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
