"""statloom: statistical-data import jobs on Spark DataFrames.

The package turns raw published observation files, sheets, catalogues and detections into clean
canonical observations, variable catalogues, place hierarchies, aggregates, hazard events and
release-comparison reports. Every operator is a ``DataFrame -> DataFrame`` function; the jobs in
``statloom.plans`` compose them over the input tables of a folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
