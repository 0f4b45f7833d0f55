import os

import pytest

from billgauge.session import build_session
from tests.odd_tables import make_arrow_table, generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Generated code processes too few rows to justify the slower C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Tasks would otherwise allocate and zero a 64 MB page for every small sort.
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory containing the sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Return the directory of sample tables large enough to evaluate models and estimates."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write the synthetic edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(params=["odd_tables", "sample_tables"])
def tables(request) -> str:
    """Parametrize a test over the edge-case and sample table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from rows using the named table's schema."""
    return lambda name, rows: spark.createDataFrame(make_arrow_table(name, rows))
