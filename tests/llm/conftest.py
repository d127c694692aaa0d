import pyarrow.parquet as pq
import pytest

from haulscope.session import using_settings
from tests.llm.corpora import make_edge_case_tables, texts_by_id, write_corpus
from tests.support import get_sample_data_path


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str]:
    return texts_by_id(make_edge_case_tables()["documents"])


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def sample_texts() -> dict[int, str]:
    table = pq.read_table(f"{get_sample_data_path('sf0.01')}/documents.parquet")
    return texts_by_id(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )


@pytest.fixture(params=["odd", "sample"])
def corpus(request) -> tuple[str, dict[int, str]]:
    """Return the corpus directory and its document texts keyed by doc_id."""
    corpus_dir = request.getfixturevalue(
        "sample" if request.param == "sample" else "odd_corpus"
    )
    return corpus_dir, request.getfixturevalue(f"{request.param}_texts")
