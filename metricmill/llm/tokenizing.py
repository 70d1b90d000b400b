"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from metricmill.llm.batches import BATCH_BYTES, rechunk, use_small_batches

TOKEN_ID = np.dtype("<u4")
# Maximum size of each worker's cache of words and their token ids.
MEMO_BYTES = 32 * 1024**2
_WORDS_PER_CALL = 128
_SEPARATOR = "^"

Encoder = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def make_document_encoder(spark: SparkSession, path: str, end_id: int) -> Encoder:
    """Build an executor-side function that replaces ``text`` with ``ids``, in small batches.

    The ids are serialized as ``TOKEN_ID`` bytes and end with ``end_id``. No other special tokens
    are added, and truncation and padding are disabled. The tokenizer file is read on the driver.

    A tokenizer that discards whitespace encodes each word independently. In that case each worker
    caches token ids per word, which is several times faster and gives identical results. Other
    tokenizers encode each text as a whole.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_word_cache = _encodes_words_independently(tokenizer)
    # Workers reuse broadcast values, so the populated cache persists across tasks.
    cache = {"words": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
    broadcast_state = spark.sparkContext.broadcast((tokenizer, cache))
    end_bytes = np.array([end_id], TOKEN_ID).tobytes()

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Spark allocates one core per task, so stop the library from starting a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = batch["text"].cast(pa.string())
        if use_word_cache:
            ids = _encode_by_word(*broadcast_state.value, texts)
        else:
            ids = pa.array(
                [
                    _encode_text(broadcast_state.value[0], text).tobytes()
                    for text in texts.to_pylist()
                ]
            )
        pa.default_memory_pool().release_unused()
        terminated_ids = pc.binary_join_element_wise(ids, end_bytes, b"")
        return batch.append_column("ids", terminated_ids).drop_columns("text")

    use_small_batches(spark)
    # Each lookup scans the entire cache, so look up a whole batch at once.
    return lambda batches: rechunk(
        map(encode, rechunk(batches, "text", BATCH_BYTES)), "ids"
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, TOKEN_ID
    )


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict, texts: pa.Array
) -> pa.BinaryArray:
    words = pc.ascii_split_whitespace(texts)
    dict_array = (
        pa.chunked_array([cache["words"], words.flatten()])
        .dictionary_encode()
        .chunks[-1]
    )
    new_words = dict_array.dictionary[len(cache["words"]) :]
    ids = pa.concat_arrays([cache["ids"], *_encode_words(tokenizer, new_words)])
    # Frequent words appear early, so a full cache stops growing instead of evicting entries.
    if dict_array.dictionary.nbytes + ids.nbytes <= MEMO_BYTES:
        cache.update(words=dict_array.dictionary, ids=ids)
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, ids.take(dict_array.indices)), b""
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[pa.BinaryArray]:
    """Encode each word, joining groups of words with a separator to amortize per-call overhead."""
    separator_bytes = _encode_text(tokenizer, _SEPARATOR).tobytes()
    for group in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
        parts = (
            _encode_text(tokenizer, f" {_SEPARATOR} ".join(group))
            .tobytes()
            .split(separator_bytes)
        )
        if len(parts) != len(group) or any(
            len(part) % TOKEN_ID.itemsize for part in parts
        ):
            parts = [_encode_text(tokenizer, word).tobytes() for word in group]
        yield pa.array(parts, pa.binary())


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check whether all ASCII whitespace only delimits words, without affecting the token ids."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(content.split() != [content] for content in added_tokens):
        return False
    words = ["It", "'s", "12", "3", "naïve", "?!", _SEPARATOR, "語", "end."]
    ids_per_word = [_encode_text(tokenizer, word) for word in words]
    return all(map(len, ids_per_word)) and all(
        np.array_equal(
            _encode_text(tokenizer, sep.join(["", *words, ""])),
            np.concatenate(ids_per_word),
        )
        for sep in (*" \t\n\v\f\r", "  ", "\n\n", "\r\n")
    )
