"""Runnable queries and jobs: each reads the tables under a folder and
returns a DataFrame. Reference SQL (DuckDB dialect, over views named after the
tables) sits beside the queries whose output is exactly defined."""
