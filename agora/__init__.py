"""agora: Spark-native analytics over text, social posts, friend graphs and reviews.

The library is a set of functions from DataFrames to DataFrames (``agora.operators``),
readers and writers (``agora.sources``), column-expression helpers
(``agora.functions``), models (``agora.ml``), streaming jobs (``agora.streaming``)
and ready-made jobs that read a folder of Parquet tables (``agora.plans``).
"""

__version__ = "0.1.0"
