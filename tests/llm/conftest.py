"""Fixtures for the sample corpus and tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cloakroom.llm.encoding import Encoder
from cloakroom.llm.queries import build_packing_encoder
from tests.llm.corpus import Corpus


@pytest.fixture(scope="session")
def corpus(data_root: Path) -> Corpus:
    return Corpus(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabularies() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabulary files")


@pytest.fixture(scope="session")
def encoder(spark: SparkSession, vocabularies: None) -> Encoder:
    return build_packing_encoder(spark)
