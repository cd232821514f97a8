import pytest

from tests.llm.building import TABLES, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Edge-case corpus: nulls, empty and very long texts, duplicate texts, rows and IDs, and conflicting column names."""
    return write_tables(tmp_path_factory.mktemp("odd_corpus"), TABLES)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty_corpus"),
        {name: table[:0] for name, table in TABLES.items()},
    )


@pytest.fixture(params=["odd_corpus", "sample_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
