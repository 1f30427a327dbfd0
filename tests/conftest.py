import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import INPUT_TABLES, write_tables
from tidemark.session import build_session
from tidemark.sources.files import Folder
from tidemark.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with DST and a half-hour offset exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, [])
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def crash_before(monkeypatch):
    """Make the next write to a table fail once, after writing its files but before committing."""
    original_write_note = Folder.write_note

    def inject_failure(table):
        def fail_once(folder, child, text=""):
            if not child.startswith(f"{table.name}/"):
                return original_write_note(folder, child, text)
            monkeypatch.setattr(Folder, "write_note", original_write_note)
            raise OSError("simulated crash")

        monkeypatch.setattr(Folder, "write_note", fail_once)

    return inject_failure


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
