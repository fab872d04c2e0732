import os
import tempfile

import duckdb
import pytest

from tablero.session import build_session

PROJECT_TABLES = ["payments", "nps_responses", "support_tickets", "campaigns",
                  "campaign_events", "page_tracks", "survey_responses", "survey_exports",
                  "theme_replies", "theme_examples"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="tablero-tests-")
    session = build_session("local[4]", "tablero-tests", shuffle_partitions=8, extra=extra)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
