import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    make_book_body,
    make_config_body,
    make_df,
    payload,
    collect_rows,
)
from tidemark.cli import main
from tidemark.schemas import PAYLOADS
from tidemark.sources.landing import land_payloads


def test_list_prints_job_names_and_descriptions(capsys):
    main(["list"])
    assert "daily_usd_volume            The main report" in capsys.readouterr().out


@pytest.mark.parametrize(
    "ingest", [["collect", "--exchanges", "x.example"], ["follow"]]
)
def test_ingest_to_report_end_to_end(spark, tmp_path, capsys, ingest):
    # The responses are synthetic test data.
    responses = [
        payload(1, "config", make_config_body(("a_b", "a", "b", 2))),
        payload(2, "orderbook", make_book_body((100, 4, 2), (110, 9, 2))),
    ]
    landing_dir = land_payloads(
        make_df(spark, PAYLOADS, responses), str(tmp_path / "landing")
    )
    store_args = ["--store", str(tmp_path / "store")]
    main([*ingest, "--landing", landing_dir, *store_args])
    main(["compact", *store_args])

    main(
        [
            "run",
            "slippage",
            *store_args,
            "--set",
            "lots=4",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    report = collect_rows(pq.read_table(tmp_path / "report"))
    assert report == [(1, NOON, "sell", 8, True, 100, 110, 105.0, 1.05)]

    main(
        [
            "sql",
            "SELECT name FROM markets WHERE base = :base",
            "--set",
            "base=a",
            *store_args,
        ]
    )
    assert "a_b" in capsys.readouterr().out
