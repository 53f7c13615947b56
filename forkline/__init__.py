"""forkline: Spark jobs for a restaurant discovery and reservation marketplace.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
writers), ``operators`` (DataFrame-to-DataFrame rules), ``plans`` (jobs over a
data folder) and ``streaming`` (Structured Streaming jobs and keyed tables).
"""
