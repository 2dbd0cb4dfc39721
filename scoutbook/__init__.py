"""scoutbook: sports analytics on Spark.

Team tables from match results, player rankings from match sheets, cleaning of
scraped player profiles, and statistics, models and similarity search over
racing-driver careers. Every job is a function from DataFrames to DataFrames
(or from a table folder to a DataFrame), so the same code runs on one season
on a laptop or on many leagues on a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
