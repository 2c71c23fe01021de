import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyfit.llm import jobs
from tallyfit.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_documents(small_dir) -> dict[int, str]:
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function mapping (tokenizer name, text) to token IDs from the tokenizers library."""
    names = jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER
    tokenizers = {name: Tokenizer.from_file(get_tokenizer_path(name)) for name in names}
    return (
        lambda name, text: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
