"""Structured Streaming jobs over arriving click events and booking lines.

Sources are folders of Parquet files that arrive over time (read with a
declared schema); progress lives in a checkpoint folder, so a stopped query
resumes where it stopped. Sinks are written from ``foreachBatch`` in a way
that makes a replayed micro-batch harmless: appends skip rows already in the
table, and keyed tables are replaced by an atomic commit of the merge.
"""
