"""Storage I/O for landed CSV files, stored tables and Parquet exports."""
