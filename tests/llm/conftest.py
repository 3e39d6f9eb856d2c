"""Where the tokenizer files lie."""

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
