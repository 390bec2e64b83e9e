"""Shared fixtures for tokenizers and sample documents."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_folder) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_folder / "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def samples(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(samples) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{samples}/documents.parquet").to_pylist()
    }
