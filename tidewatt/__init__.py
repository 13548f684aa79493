"""Household energy telemetry curation on Spark.

The package turns raw platform extracts (households, registered devices and
half-hourly interval readings) into a curated interval dataset, household
daily summaries, an audit table of set-aside readings and data-quality
reports. All work is expressed with DataFrame operations so that Spark plans,
partitions and shuffles it.

Layout:

* ``functions``  column expressions: instant parsing, local dates, units, energy sums
* ``sources``    declared schemas, table and file readers, sinks
* ``operators``  single curation steps (version ranking, validation, enrichment)
* ``plans``      compositions of the steps into datasets and reports
* ``streaming``  micro-batch maintenance of the same datasets
* ``queries``    one ``(spark, folder)`` callable per named dataset or report
"""

DEFAULT_ZONE = "Pacific/Auckland"
