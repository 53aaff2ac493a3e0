"""cropbook: load daily farm report workbooks and answer daily product reports on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), scalar
column expressions (``functions``), readers and writers (``sources``), end-to-end
jobs over a folder of tables (``plans``) and Structured Streaming jobs
(``streaming``).  Sheet layouts are data (``templates``), so other report forms
can be loaded by passing other templates.
"""

__version__ = "0.1.0"
