import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from shoptrail.catalog import all_queries
from shoptrail.session import build_session
from shoptrail.sources.tables import SCHEMAS, table_path
from tests import awkward
from tests.support import CLUSTER_LIKE_CONF, DATA_SETTINGS, arrow_table, session_with


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark: SparkSession) -> SparkSession:
    return session_with(spark, CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the path to a realistic dataset of about 15,000 stored events."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_data_folder(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_data_folder(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="session", autouse=True)
def query_results(
    request, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected ``test_query`` case, keyed by query name and dataset.

    Small Spark jobs are mostly idle, so the queries run concurrently and alongside the other tests.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    data_dirs = {dataset: request.getfixturevalue(dataset) for _, dataset in cases}
    queries = all_queries()

    def run_query(name: str, dataset: str) -> pa.Table:
        return queries[name](
            session_with(spark, DATA_SETTINGS[dataset]), data_dirs[dataset]
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def _write_data_folder(data_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, name), table_path(str(data_dir), name))
    return str(data_dir)
