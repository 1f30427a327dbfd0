from tests.support import assert_same_rows, at, make_df, payload
from tidemark.schemas import PAYLOADS
from tidemark.sources import landing


def test_payloads_round_trip_and_malformed_lines_are_quarantined(
    spark, store, tmp_path
):
    # The special-character body and the malformed lines are synthetic test data.
    rows = [
        payload(
            1, "config", 'a\r\n"b"\\ ü\u2028😀\0', at("2024-03-10 05:30:00.000001")
        ),
        payload(2, "candles", "", status=None, base=""),
        payload(3, "orderbook", None),
    ]
    malformed_lines = [
        '{"payload_id": 4, "exch',
        "no json",
        "{}",
        "null",
        '{"payload_id": "five"}',
    ]
    landing.land_payloads(make_df(spark, PAYLOADS, rows), str(tmp_path))
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "cut.json").write_text("\n\n".join(malformed_lines))

    envelopes_df = landing.parse_lines(landing.read_lines(spark, str(tmp_path)))
    landing.quarantine_unreadable_lines(store, envelopes_df)
    quarantined_df = store.read(landing.UNREADABLE_LINES)
    assert_same_rows(landing.filter_readable(envelopes_df), rows)
    assert_same_rows(
        quarantined_df.select("line"), [(line,) for line in malformed_lines]
    )
    assert quarantined_df.first().file.endswith("later/cut.json")
