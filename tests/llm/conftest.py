"""One Spark session for the corpus operators' tests."""

import pytest

from fitforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="fitforge-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
