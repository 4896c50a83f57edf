"""reelframe: Spark-native film-catalogue analytics.

The library turns a log of movie-details API responses into a typed raw film
table, cleans it into a flat catalogue, and computes rankings, searches,
grouped summaries, chart datasets, data-quality profiles, graph and model
outputs over it.  Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans the whole job and the work runs on executors.
"""

__version__ = "0.1.0"
