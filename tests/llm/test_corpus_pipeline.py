import numpy as np

import corpus_pipeline
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS_SCHEMA = (
    "score int, kept int, row int, n_hit int, secrets int, ids int"
)


def write_corpus_tables(frame, data_dir, documents, benchmark) -> str:
    rows = [
        (doc_id, text, lang, None, None, *range(6)) for doc_id, text, lang in documents
    ]
    frame(rows, f"{DOCUMENTS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(benchmark, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(
    spark, frame, tmp_path, token_ids
):
    story = generate_text(1, 200)
    question = generate_text(2, 12)
    long_text = generate_text(3, 50_000, "bb")
    documents = [
        *[(1, story, "aa")] * 2,
        (2, f"{story} kari", "aa"),
        (3, long_text, "bb"),
        (4, f"{generate_text(4, 50)} {question}", "aa"),
        # Dummy password for testing redaction.
        (5, f"{generate_text(5, 50)} password=notreal123", None),
        (6, "这是 另一种 文字", None),
        (7, None, "aa"),
        (8, "", "aa"),
        (None, generate_text(9, 3), None),
    ]
    data_dir = write_corpus_tables(
        frame, tmp_path, documents, [(1, question), (2, None)]
    )
    chunks_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs[:-1])
    retained_ids = [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for df in stage_dfs[:-1]
    ]
    assert retained_ids == [
        [1, 1, 2, 3, 4, 5, None],
        [1, 3, 4, 5, None],
        [1, 3, 5, None],
        [1, 3, 5, None],
    ]

    masked = f"{generate_text(5, 50)} password=[SECRET]"
    assert collect_sorted_rows(
        stage_dfs[3].exceptAll(source_df), "text", "n_chars"
    ) == [(masked, len(masked))]
    packed = b"".join(
        ids for *_, ids in collect_sorted_rows(chunks_df, "doc_id", "piece", "ids")
    )
    texts = story, long_text, masked, generate_text(9, 3)
    expected = [i for text in texts for i in (*token_ids(text), 0)]
    assert np.frombuffer(packed, "<u4").tolist() == expected


def test_drops_unknown_languages_written_in_known_script(spark, frame, sample_dir):
    # Synthetic news articles in Dutch and Italian.
    unknown_language_texts = [
        "De gemeenteraad heeft gisteren besloten dat de oude brug over de rivier volgend jaar "
        "wordt vervangen. Veel bewoners maken zich zorgen over het verkeer en vragen om een "
        "tijdelijke oplossing voor fietsers.",
        "Il consiglio comunale ha deciso ieri che il vecchio ponte sul fiume sarà sostituito il "
        "prossimo anno. Molti abitanti sono preoccupati per il traffico e chiedono una soluzione "
        "provvisoria.",
    ]
    known_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs_df = known_df.unionByName(
        frame(
            [(-1, text, None, None, None) for text in unknown_language_texts],
            DOCUMENTS_SCHEMA,
        )
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, sample_dir)
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        known_df, "doc_id"
    )


def test_empty_tables(spark, frame, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_tables(frame, tmp_path, [], [])).count()
        == 0
    )
