"""revlens: review analytics on Spark.

Cleans marketplace review exports, reports rating and text statistics, builds
TF-IDF features, trains per-category sentiment models, combines them by soft
voting and learns topics, all as DataFrame jobs and MLlib pipelines.
"""

__version__ = "0.1.0"
