"""Martsmith turns operational tables into tested star schemas on Spark.

``functions``, ``operators``, ``quality`` and ``sources`` work on any tables. ``plans`` and
``streaming`` compose them into the warehouse of an online shop. ``llm`` prepares text corpora.
"""

__version__ = "0.1.0"
