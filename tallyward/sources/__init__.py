"""I/O for landing files, Parquet datasets, stored tables and the load manifest."""
