"""aqicast: air-quality index series, features and forecasts as Spark jobs.

Hourly PM2.5 readings, stored pollution-service responses and daily observation
files become daily AQI series per site and county, lag and rolling features,
random-forest models and recursive multi-day forecasts, plus the prediction log
that compares forecasts with what was later measured.

Layout:

* ``functions``  Column expressions: the AQI scale, categories, dates, windows.
* ``sources``    Table reads and writes, payload parsing, CSV exchange, model store.
* ``operators``  DataFrame-to-DataFrame steps that plans compose.
* ``plans``      Whole jobs over a folder of tables, one function per job.
* ``streaming``  Structured Streaming jobs for incremental ingest and collection.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
