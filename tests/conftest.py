import os

import pytest

from spotgrid.session import get_local_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on the session time zone, so use one with a half-hour offset
    # from both UTC and the market's time zone.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return awkward_tables.write(spark, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return awkward_tables.write_tables(spark, tmp_path_factory.mktemp("empty"), {})
