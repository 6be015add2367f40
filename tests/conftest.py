"""Fixtures shared by all tests."""

import pytest

from tests.building import configured
from tests.comparing import sample_dir
from tests.messy import write_messy_tables
from tillroll import build_session
from tillroll.sources.scratch import scratch_scope


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Provide a local Spark session in a DST time zone. Results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(params=["messy", "sf0.01"])
def data_dir(request):
    """Parametrize a test over the messy and sample data directories."""
    return (
        request.getfixturevalue("messy_dir")
        if request.param == "messy"
        else sample_dir(request.param)
    )


@pytest.fixture
def many_tasks(spark):
    """Spread small inputs across multiple shuffle partitions to mimic a large dataset."""
    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(settings):
        yield
