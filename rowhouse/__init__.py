"""rowhouse: Spark jobs that turn a property-listing crawl into clean, typed tables.

The library is a set of plain functions:

* ``rowhouse.functions`` – ``Column -> Column`` expressions (text clean-up, price and
  date parsing, content keys).
* ``rowhouse.operators`` – ``DataFrame -> DataFrame`` steps (cleaning, medians,
  relational model, quality profiles, crawl-history analytics, HTML extraction).
* ``rowhouse.sources`` / ``rowhouse.sinks`` – readers and writers (Parquet tables,
  JSON document exports, CSV feeds, JDBC).
* ``rowhouse.streaming`` – incremental ingest of landing lines with Structured Streaming.
* ``rowhouse.plans`` – end-to-end jobs of the form ``job(spark, data_dir)`` that read the
  store tables from ``data_dir`` and return a DataFrame.
"""

__version__ = "0.1.0"
