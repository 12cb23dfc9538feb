import pytest
from tokenizers import Tokenizer

from shelftally.llm.byte_bpe import default_tokenizer_path
from shelftally.llm.secret_examples import generate_synthetic_findings
from shelftally.llm.secret_scan import fit_secret_filter
from tests.llm.texts import read_sample_rows


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="session")
def forest(spark):
    return fit_secret_filter(generate_synthetic_findings(spark))


@pytest.fixture(scope="session")
def sample_texts(small_data) -> dict[int, str]:
    return dict(read_sample_rows(small_data, "documents", "doc_id", "text"))
