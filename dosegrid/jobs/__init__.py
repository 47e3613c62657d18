"""End-to-end batch jobs. Each takes input paths or DataFrames and an output path."""
