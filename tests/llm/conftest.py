import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
])


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts (ids count from 0) or from (id, text) pairs."""
    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def real_texts(spark, sf001):
    """Id and text of the smallest table set's documents."""
    return {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
