"""vitrine: retail campaign analytics on Spark.

The package keeps a raw layer of shoppers, products and order lines, tracks a
campaign model delivered as JSON messages, scores shoppers against products to
produce discounted campaign sales (in batch or as a stream), and generates
reproducible retail datasets.  Every job is a DataFrame plan; nothing is
collected to the driver except bounded scalars.

Layout:
    sources/    table, CSV and catalog I/O
    functions/  column expressions (message decoding, seeded draws, dates)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs taking (spark, data_dir)
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
