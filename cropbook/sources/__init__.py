"""Readers and writers: table folders, the landing folder, workbook decoding, JDBC."""
