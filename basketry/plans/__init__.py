"""Jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds one ``<name>.parquet`` per input table.  The jobs
compose the operators; nothing is collected except small summaries such as
quantile edges and model parameters.
"""
