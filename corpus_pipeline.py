"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return the same columns as the ``documents`` table.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from metricmill.llm.decontamination import drop_contaminated
from metricmill.llm.language_id import (
    filter_by_language,
    learn_min_scores,
    learn_profiles,
)
from metricmill.llm.near_duplicates import drop_near_duplicates
from metricmill.llm.packing import pack_documents
from metricmill.llm.queries import PACKING_END_ID, TOKENIZER
from metricmill.llm.secret_scan import (
    learn_formats,
    redact_secrets,
    rule_labelled_credentials,
)
from metricmill.llm.tables import read_corpus_table
from metricmill.llm.tokenizing import resolve_tokenizer_path
from metricmill.session import job_session
from metricmill.sources.scratch import materialize, scratch_scope
from metricmill.sources.sinks import OutputFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the corpus's labelled languages."""
    profiles = materialize(learn_profiles(docs))
    return filter_by_language(
        docs, profiles, min_score=learn_min_scores(docs, profiles)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``."""
    return redact_secrets(
        docs, learn_formats(rule_labelled_credentials(docs)), length="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), PACKING_END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage writes a new table under ``output_dir``, which the next stage reads.
    """
    output = OutputFolder.at(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = output.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the table of every stage")
    arguments = parser.parse_args()
    run(job_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
