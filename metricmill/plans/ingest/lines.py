"""Read text files into a DataFrame of numbered lines, the input format for export loads."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.operators.ranking import add_row_number
from metricmill.sources.csv_files import Paths


def read_lines(
    spark: SparkSession, paths: Paths, dataset: str, folders: int = 0
) -> DataFrame:
    """Return one row per line: ``dataset``, ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are read and numbered in parallel. Files are identified by name, so a moved file is
    not loaded twice. Duplicate names raise ``ValueError``. To disambiguate paths like ``12/feed.csv``
    and ``13/feed.csv``, set ``folders`` to the number of parent directories to include in the name.
    """
    raw_df = spark.read.text(paths)
    name_counts = Counter(
        "/".join(path.split("/")[-1 - folders :]) for path in raw_df.inputFiles()
    )
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"several files are named {duplicates[0]}; tell them apart by their folders"
        )
    path_suffix = F.substring_index("_metadata.file_path", "/", -1 - folders)
    lines = raw_df.select(
        (path_suffix if folders else F.col("_metadata.file_name")).alias("file_name"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place_in_block"),
        F.col("value").alias("line_text"),
    )
    return add_row_number(
        lines, ["file_name"], ["file_block_start", "place_in_block"]
    ).select(
        F.lit(dataset).alias("dataset"),
        "file_name",
        F.col("position").alias("line_no"),
        "line_text",
    )
