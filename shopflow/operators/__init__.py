"""The jobs, as functions from DataFrames to DataFrames, one module per domain."""
