"""Readers for landed Parquet tables and their raw workbook and CSV source exports."""
