"""End-to-end analyses: team tables, player rankings, profile cleaning,
career statistics, models and similarity search.

Each module has pure functions from input DataFrames to result DataFrames and
``run_*`` jobs that read a table folder and return the result.
"""
