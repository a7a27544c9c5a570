import pyarrow.parquet as pq
import pytest

from lagwise.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lagwise.llm.segments import TokenizerFile


@pytest.fixture(scope="session")
def word_tokenizer(spark) -> TokenizerFile:
    return TokenizerFile.read(spark, WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer(spark) -> TokenizerFile:
    return TokenizerFile.read(spark, BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def small_documents(small_tables) -> list[tuple]:
    table = pq.read_table(f"{small_tables}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
