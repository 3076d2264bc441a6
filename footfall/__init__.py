"""footfall: visit analytics and weekly demand forecasting on Spark.

The package turns raw visit records, a landmark catalogue, daily weather,
local events and public holidays into analytical reports, data-quality
profiles, a weekly feature table, and naive / random-forest / seasonal ARIMA
forecasts with their evaluation. Every operator is a function from Spark
DataFrames to a Spark DataFrame, so the work is planned by Catalyst and runs
on the executors; the driver only ever sees small results.

Layout:

- ``sources``   reading raw tables with declared schemas, stored tables, sinks
- ``functions`` column expressions shared by operators (dates, metrics, draws)
- ``operators`` DataFrame-in, DataFrame-out building blocks
- ``plans``     end-to-end jobs that read a data folder and run operators
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
