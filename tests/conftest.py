import os

import pytest

from marquee.session import build_session, shared_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", conf={"spark.sql.shuffle.partitions": "8"})
    shared_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root) -> str:
    """A folder of test tables; the odd copy carries NULLs, repeats and
    repeated keys."""
    return os.path.join(data_root, request.param)
