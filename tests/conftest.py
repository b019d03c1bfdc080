import tempfile

import pytest

from vitrine.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="vitrine-warehouse-")},
    )
    yield session
    session.stop()
