import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.limits import TINY_LIMITS
from tests.odd_tables import write_edge_case_tables
from wickline import session


@pytest.fixture(scope="session")
def spark():
    """Yield a session in a time zone with DST; no result may depend on the session time zone."""
    spark_session = session.build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    spark_session.sparkContext.setLogLevel("OFF")
    yield spark_session
    spark_session.stop()


@pytest.fixture
def tiny_limits(spark):
    with session.overridden(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(spark, request):
    with session.overridden(
        spark, TINY_LIMITS if request.param == "tiny limits" else {}
    ):
        yield


@pytest.fixture(scope="session")
def background():
    with ThreadPoolExecutor(max_workers=min(6, os.cpu_count())) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(spark, background, request):
    """Run `check(session, case)` concurrently for a test that is parametrized by `case`.

    Small Spark jobs leave most cores idle, so the first case submits all selected cases, each in
    an isolated session, and every case then waits on its own future.
    """
    pool, futures = background

    def run(check, settings=None):
        def run_isolated(case):
            case_session = spark.newSession()
            with session.overridden(case_session, settings or {}):
                check(case_session, case)

        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(
                    run_isolated, item.callspec.params["case"]
                )
        futures[request.node.nodeid].result()

    return run


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)
