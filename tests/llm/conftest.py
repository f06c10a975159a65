import pyarrow.parquet as pq
import pytest

from shoptrail.sources.tables import table_path
from tests.llm import odd


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_corpus(str(tmp_path_factory.mktemp("odd-corpus")), slice(None))


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus with three rows per table and only null or empty texts."""
    return _write_corpus(str(tmp_path_factory.mktemp("blank-corpus")), slice(3))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_corpus(str(tmp_path_factory.mktemp("empty-corpus")), slice(0))


def _write_corpus(data_dir: str, row_slice: slice) -> str:
    for name, table in odd.tables().items():
        pq.write_table(table[row_slice], table_path(data_dir, name))
    return data_dir
