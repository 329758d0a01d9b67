import pytest

from vitalshift.llm.jobs import PACKING_TOKENIZER, STORE_TOKENIZER
from vitalshift.llm.tokens import DocumentEncoder, get_tokenizer_path


@pytest.fixture(scope="session")
def word_encoder() -> DocumentEncoder:
    return DocumentEncoder.load(get_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="session")
def byte_encoder() -> DocumentEncoder:
    return DocumentEncoder.load(get_tokenizer_path(STORE_TOKENIZER))


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches so that groups and keys span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
