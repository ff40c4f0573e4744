"""regimelens: trader behaviour under market-sentiment regimes, as Spark DataFrame jobs.

The library joins an exchange fill log to a daily fear/greed index and builds
account-day, market-day and account tables, regime reports, segments, behavioural
archetypes and a profitable-day classifier. Every step is a function from
DataFrames to a DataFrame, so Catalyst sees one plan per report.
"""

__version__ = "0.1.0"
