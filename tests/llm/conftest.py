from collections.abc import Callable
from functools import cache

import pytest
from tokenizers import Tokenizer

from eventshare.llm.tokens import Vocabulary, load_word_vocabulary
from tests.llm.support import make_edge_case_rows, read_rows, write_documents


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_word_vocabulary()


@pytest.fixture(scope="session")
def ids_of(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a full text and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    )


@pytest.fixture(scope="session")
def corpus(sample_tables: str) -> list[tuple]:
    """Return the sample documents combined with edge-case documents."""
    return (
        read_rows(sample_tables, "documents", "doc_id", "text", "lang", "source")
        + make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def corpus_dir(corpus: list[tuple], tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(tmp_path_factory.mktemp("corpus"), corpus)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(tmp_path_factory.mktemp("empty"), [])
