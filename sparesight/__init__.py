"""sparesight: spare-parts planning jobs on Spark.

Availability reports, replenishment decisions, order entry, promise-date
updates, document mining and clipboard identifier streams, written as
DataFrame and Structured Streaming jobs that scale with the ERP tables.
"""

__version__ = "0.2.0"
