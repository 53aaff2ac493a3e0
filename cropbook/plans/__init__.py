"""End-to-end jobs over a folder of stored tables.

Every job here takes ``(spark, tables_dir, **parameters)``: ``tables_dir``
holds the stored tables (``products``, ``harvest_lines``, ``landing_files``,
``sheet_cells`` ...) as ``<name>.parquet``.  Jobs return DataFrames; those that
write take or create an output folder and return what they read back.
"""
