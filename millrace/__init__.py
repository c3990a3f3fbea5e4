"""millrace: batch and streaming analytics over landed retail, weather and text feeds.

Raw files land as line tables (one row per line of a delivered file). The library
parses them into typed rows with explicit, byte-exact rules, reports what it rejects,
and computes revenue, price, temperature and word-frequency reports as Spark
DataFrame plans.

Layout:

* ``functions``  column expressions: field splitting, number and date parsing, words
* ``sources``    readers that turn line tables into typed rows
* ``sinks``      text and table writers that refuse to overwrite
* ``operators``  reusable aggregate, ranking, sketch and incremental operators
* ``plans``      the reports themselves, as DataFrame -> DataFrame functions
* ``streaming``  Structured Streaming versions of the reports
* ``jobs``       each report bound to a folder of landed tables
"""

__version__ = "0.1.0"
