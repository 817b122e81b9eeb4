"""Daily-weather summaries on Spark.

The library turns archive responses and landed yearly CSV files into a raw
daily table, and the raw table into monthly statistics, a month-of-year
climatology and quality reports.  Every operator is a function from
DataFrames to a DataFrame; jobs that read and write stored tables live in
``meteolake.plans`` and ``meteolake.jobs``.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
