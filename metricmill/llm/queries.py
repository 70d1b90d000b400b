"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricmill.llm import permutation_index, secret_scan
from metricmill.llm.capture_index import build_capture_index
from metricmill.llm.decontamination import find_contamination
from metricmill.llm.html_extraction import extract_main_text
from metricmill.llm.language_id import identify_language, learn_profiles
from metricmill.llm.near_duplicates import find_near_duplicates
from metricmill.llm.packing import pack_documents
from metricmill.llm.tables import read_corpus_table
from metricmill.llm.token_files import read_token_files, write_token_files
from metricmill.llm.tokenizing import resolve_tokenizer_path
from metricmill.llm.url_filter import SiteRule, classify_urls
from metricmill.llm.warc import read_warc, write_warc
from metricmill.sources.scratch import new_scratch_path

SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
FILE_END_ID = 1
QUERY_ID_STEP = 50


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the site rules and term vocabulary."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language profile training as a test set."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(docs, learn_profiles(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest other vectors for each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return permutation_index.search(
        permutation_index.build_index(embeddings), queries, k=5
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using the rules and the formats learned from rule matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    formats = secret_scan.learn_formats(secret_scan.rule_labelled_credentials(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(docs, formats, whole_matches=True).select(
        "doc_id",
        *map(count_spans, secret_scan.SECRET_RULES),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(secret_scan.FORMAT_KIND),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark items, and which items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return per-document metadata."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_path, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), FILE_END_ID
    )
    tokens = read_token_files(spark, output_path)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read the records back and build a capture index."""
    output_path = output_dir or new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_path)
    return build_capture_index(read_warc(spark, output_path, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
        "position",
    )
