import pytest

from comptoir.llm.encoding import resolve_tokenizer_path
from comptoir.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY


@pytest.fixture(scope="session", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def vocabulary(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="session")
def byte_vocabulary():
    return resolve_tokenizer_path(BYTE_VOCABULARY)
