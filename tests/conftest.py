import os

import pytest

from coldshelf.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that the queries run on",
    )
    parser.addoption(
        "--catalog",
        default="in-memory",
        choices=["in-memory", "hive"],
        help="hive runs embedded",
    )
    parser.addoption(
        "--seed", default=1, type=int, help="the seed of the made-up billing tables"
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone=UTC -Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.catalogImplementation": request.config.getoption("--catalog"),
            "spark.hadoop.javax.jdo.option.ConnectionURL": "jdbc:derby:memory:metastore;create=true",
            "spark.hadoop.hive.exec.scratchdir": str(base_dir / "hive"),
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_folder(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )
