import pyarrow.parquet as pq
import pytest

from tests.support import collect_rows


@pytest.fixture(scope="session")
def corpus(sample_dir):
    """Return the sample documents as ``{doc_id: text}``."""
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(collect_rows(table))
