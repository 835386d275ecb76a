"""Folder of the public vocabularies; the Spark session comes from the parent folder."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
