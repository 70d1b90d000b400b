"""Input tables for the corpus operators, each stored at ``<data_dir>/<name>.parquet``.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``pages`` has
``page_id``, ``url`` and ``html``; ``embeddings`` has ``vec_id`` and ``embedding``; ``benchmark``
has ``item_id`` and ``text``.
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, preserving extra columns and wider types."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
