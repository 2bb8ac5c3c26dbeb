"""bazaarlens: catalogue analytics for marketplace product listings on Spark.

The package profiles and cleans a listing export, summarises and ranks listings
by price, discount, shipping, rating, vendor and category, prepares features,
trains and evaluates score models, classifies points by cosine nearest
neighbours and mines association rules. Every job is a Spark DataFrame plan:

- ``sources``   readers and writers for the listing export (Parquet and CSV)
- ``functions`` column expressions shared by the jobs (classes, bins, Pearson r)
- ``operators`` DataFrame-in, DataFrame-out building blocks
- ``plans``     the named jobs, each taking ``(spark, data_dir)``
- ``streaming`` incremental ingest of new export files
"""

__version__ = "0.1.0"
