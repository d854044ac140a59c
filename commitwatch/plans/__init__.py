"""The audit's queries and jobs.

Each public query function takes ``(spark, root)``, where ``root`` is the folder
holding the source tables as ``{name}.parquet``, and returns a lazy DataFrame.
The DataFrame-level builders beside them take a :class:`~commitwatch.sources.Sources`
snapshot, so jobs can share one read of every table between queries.
"""
