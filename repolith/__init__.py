"""repolith: validated, analytics-ready repository tables on Apache Spark.

The library turns semi-structured repository records, as a paged REST API
returns them, into typed tables: it unwraps landed API pages, validates and
cleans records against a declared field model (setting rejects aside with
their reasons), merges them by key with last-arrival-wins semantics, gates
publication on data-quality checks, and derives silver and gold tables.

Every operator is a function from DataFrames to DataFrames built from
Spark's built-in expressions, so Catalyst plans and optimises all of it.
"""

__version__ = "0.1.0"
