import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from tastemesh.llm.queries import BYTE_VOCABULARY, PACKING_VOCABULARY
from tastemesh.llm.tokens.chunks import resolve_tokenizer_path

settings.register_profile(
    "repeatable", deadline=None, derandomize=True, max_examples=300
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_VOCABULARY))
