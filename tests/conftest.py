import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roadband.model.bundle import load_current
from tests import made_up


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="compare every run with its SQL on every data set",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a fractional-hour UTC offset, so that any time-zone-dependent result fails its test."""
    session = (
        SparkSession.builder.master("local[4]")
        .appName("roadband-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Disable the C2 JIT compiler, as its overhead does not pay off for thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_dataset(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    return made_up.write_dataset(
        tmp_path_factory.mktemp("learnable"), made_up.make_training_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory whose tables are empty except for a single model bundle."""
    return made_up.write_dataset(
        tmp_path_factory.mktemp("empty"),
        {"model_bundles": made_up.make_model_bundles()[:1]},
    )


@pytest.fixture
def lose_executors(spark):
    """Return a function that simulates losing all executors by dropping every cached block and shuffle output."""
    java_context = spark.sparkContext._jsc

    def simulate_executor_loss() -> None:
        spark_env = java_context.sc().env()
        persisted_rdd_ids = list(java_context.getPersistentRDDs())
        assert persisted_rdd_ids
        for rdd_id in persisted_rdd_ids:
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    return simulate_executor_loss


@pytest.fixture
def gathered(spark, monkeypatch) -> list:
    """Capture the Arrow tables of weight vectors that training collects to the driver during the test."""
    dataframe_cls = type(spark.range(0))
    collected_tables = []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        if "weighted" in table.column_names:
            collected_tables.append(table)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return collected_tables


@pytest.fixture(scope="session")
def models(odd_dir) -> str:
    return f"{odd_dir}/model_bundles.parquet"


@pytest.fixture(scope="session")
def model(spark, models):
    return load_current(spark, models)
