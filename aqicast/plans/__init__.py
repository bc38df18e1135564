"""Whole jobs over a folder of tables: one function of (spark, data_dir) per job."""
