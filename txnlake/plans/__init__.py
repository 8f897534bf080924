"""Whole jobs. Each public job takes the session and a folder of input tables
(``<name>.parquet``) and returns its result as a DataFrame."""
