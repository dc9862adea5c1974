"""sellstar: marketplace sales analytics as Spark DataFrame jobs.

The library turns raw marketplace extracts (orders, customers, item lines,
payments, reviews, products, sellers and category labels) into a star schema,
profiles and validates them, and answers sales and retention questions.

Layout:

* ``sellstar.sources``   reading raw tables, CSV ingestion, incremental file loads
* ``sellstar.functions`` column expressions: whitespace trimming, money, calendars
* ``sellstar.operators`` DataFrame-in, DataFrame-out jobs: staging, marts,
  profiling, analytics, calendars and data-quality checks
* ``sellstar.plans``     end-to-end jobs over a folder of raw tables
* ``sellstar.streaming`` Structured Streaming jobs
"""

__version__ = "0.1.0"
