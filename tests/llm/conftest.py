import os

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, path string"


@pytest.fixture
def table(spark: SparkSession):
    """Documents from (id, text) pairs, with columns that operators may be tempted to use as names."""
    def made(rows):
        return spark.createDataFrame([(i, text, None, "p") for i, text in rows], SCHEMA).withColumnRenamed("path", "size")
    return made


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]
