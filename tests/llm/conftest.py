from collections.abc import Callable

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from metricmill.llm.queries import TOKENIZER
from metricmill.llm.tokenizing import resolve_tokenizer_path

settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def token_ids(tokenizer_path: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text directly with `tokenizers`."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
