"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from stocksieve.llm import bpe
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd documents")
    return corpus.make_data_dir(
        data_dir, documents=corpus.table(corpus.edge_case_rows())
    )


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_dir: str) -> DataFrame:
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.make_data_dir(
        tmp_path_factory.mktemp("no documents"), documents=corpus.table([])
    )


@pytest.fixture(scope="session")
def tokenizer(spark: SparkSession) -> bpe.Tokenizer:
    return bpe.Tokenizer(spark)
