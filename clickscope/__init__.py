"""clickscope: e-commerce clickstream analytics on Apache Spark.

Batch jobs profile user sessions, rank categories, products and pages, draw
repeatable samples and compute page conversion; a Structured Streaming job
counts ad clicks, blacklists click-fraud users and keeps regional
leaderboards. Every operator is a DataFrame -> DataFrame function built from
Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
