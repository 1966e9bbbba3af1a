"""Shared fixtures for the reference tokenizer."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from flowsentry.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER}", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer_path(tokenizer_dir):
    return str(tokenizer_dir / TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a function that encodes a full text to token IDs using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
