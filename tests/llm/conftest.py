"""Fixture for locating the public tokenizer files used in the tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with byte_bpe_50k.json and word_bpe_49k.json",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
