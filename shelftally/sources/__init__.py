"""Data sources: Parquet tables, the counting database and workbook folders."""
