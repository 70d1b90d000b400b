import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from metricmill.llm import tokenizing

FRAGMENTS = [*" \t\n\r\v\f\x1c\x85\xa0 \0", *"aJΣİß1^.,!'́̌語😀", "'s", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_whole_text_encoding_even_when_cache_is_full(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 2000)
    path = tokenizing.resolve_tokenizer_path(name)
    encode = tokenizing.make_document_encoder(spark, path, 7)
    reference_tokenizer = Tokenizer.from_file(path)

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
        )
    )
    def assert_matches_reference(texts):
        batches = encode([pa.record_batch({"text": pa.array(texts, pa.string())})])
        encoded = (ids for batch in batches for ids in batch["ids"].to_pylist())
        actual = [np.frombuffer(ids, "<u4").tolist() for ids in encoded]
        assert actual == [
            [*reference_tokenizer.encode(t, add_special_tokens=False).ids, 7]
            for t in texts
        ]

    assert_matches_reference()


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizing.resolve_tokenizer_path("any.json")
