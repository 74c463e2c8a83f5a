"""lakeload: load an online shop's operational tables into a warehouse and keep their history, on Spark.

The package copies source tables into a raw *bronze* layer with audit columns (full refresh or
watermark-filtered upsert), cleans orders, order lines and shipments into *silver* facts that keep
every captured version of a row (type-2 history), and adds the checks, reports, fault injection and
streaming jobs a data team needs around such a load.

Layout:

- ``functions``: column expressions (cleaning, casting, hashing draws, time helpers).
- ``operators``: DataFrame-to-DataFrame building blocks (merge, history, keys, sketches, graph, models).
- ``sources``: reading the source tables, the versioned warehouse store, relational (JDBC) access.
- ``plans``: the bronze extracts, silver cleansing and the daily job that strings them together.
- ``streaming``: Structured Streaming jobs over the order change feed.
- ``jobs``: ready-to-run jobs, each a function of ``(spark, source_dir)`` returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
