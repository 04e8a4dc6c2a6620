"""ratinglab: predict business star ratings from listings and customer tips, on Spark.

The library turns semi-structured business listings and short customer tips into
numeric feature tables, and trains, scores and evaluates random-forest and
neural-network regressors on them. Every step is a DataFrame-in, DataFrame-out
function or a ``pyspark.ml`` stage, so row-level data stays distributed.

Packages:

* ``sources``   - table readers with explicit schemas, JSON lines, numeric CSV lines, sinks
* ``functions`` - column expressions: seeded hash, attribute encoding, word tagging, vectors
* ``operators`` - relational building blocks: businesses, attributes, tips, ranking, sampling,
                  embeddings, forest, network
* ``plans``     - the end-to-end jobs, each a function of ``(spark, tables_dir)``
* ``streaming`` - continuous tip ingestion and running noun counts
"""

__version__ = "0.1.0"
