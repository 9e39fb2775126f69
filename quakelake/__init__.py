"""quakelake: Spark jobs for seismic event catalogues and feeds.

Subpackages: ``sources`` (reading and publishing tables), ``functions``
(column expressions for parsing, projections and binning), ``operators``
(reusable DataFrame steps and the magnitude forest), ``plans`` (one function
per job) and ``streaming`` (Structured Streaming jobs).
"""
