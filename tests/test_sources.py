"""Tests for parsing raw source text. All payloads and lines are synthetic, and many are deliberately malformed."""

import json
from datetime import timedelta

import pytest

from tests import made_up
from tests.made_up import START_MS, at
from tests.support import to_sorted_pandas, records
from wickline import jobs, plans
from wickline.sources.payloads import parse_payloads
from wickline.sources.quotes import parse_quotes
from wickline.sources.records import parse_records
from wickline.sources.tables import (
    CANDLE_SCHEMA,
    CANDLE_LINES,
    CHART_PAYLOADS,
    PREDICTION_RECORDS,
    SPOT_QUOTES,
    WATCHLIST,
)


def write_payload_bodies(directory, bodies):
    return made_up.write_source_rows(
        directory,
        CHART_PAYLOADS,
        [made_up.make_payload(n, "A", 2, [], body=b) for n, b in enumerate(bodies)],
    )


def read_parquet(spark, path):
    return spark.read.parquet(str(path))


def test_payload_ticks_are_deduplicated_by_price_timestamp(spark, tmp_path):
    def make_pairs(*points):
        return [[START_MS + minute * 60_000, value] for minute, value in points]

    prices = make_pairs((5, 102), (0, 100), (5, 999), (15, 101), (45, None), (45, 7))
    volumes = make_pairs((0, 10), (5, 20), (5, 77), (30, 55), (45, 4))
    data_dir = write_payload_bodies(
        tmp_path, [json.dumps({"prices": prices, "total_volumes": volumes})]
    )
    ticks = jobs.payload_ticks(spark, data_dir).select("ts", "price", "volume")
    assert records(ticks, "ts") == [
        (at(0), 100, 10),
        (at(5), 102, 20),
        (at(15), 101, None),
        (at(45), None, 4),
    ]
    assert records(plans.payload_audit(spark, data_dir)) == [
        (0, "A", "ok", 6, 5, 2, 1, 1, 1, False)
    ]


def test_payload_requires_complete_json_object_with_valid_pairs(spark, tmp_path):
    valid_body = '{"prices":[[1,2]]}'
    expected = {
        **dict.fromkeys(
            [
                valid_body,
                f" \n{valid_body}\r\n",
                '{"prices":[[-1,2e3]],"other":{"a":"b"}}',
            ],
            "ok",
        ),
        **dict.fromkeys(
            [
                "{}",
                '{"prices":null}',
                '{"Prices":[[1,2]]}',
                '{"total_volumes":[[1,2]]}',
            ],
            "empty",
        ),
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                "7",
                valid_body[:-1],
                f"[{valid_body}]",
                f"{valid_body} x",
                f"{valid_body},{valid_body}",
            ],
            "bad_body",
        ),
        **dict.fromkeys(
            ["{'prices':[]}", '{"prices":{}}', '{"prices":[],"total_volumes":[7]}'],
            "bad_body",
        ),
        **{
            f'{{"prices":[[1,2],{item}]}}': "bad_body"
            for item in (
                "null",
                "[]",
                "[1]",
                "[1,2,3]",
                "[null,2]",
                "[1.5,2]",
                '[1,"2"]',
                "[1,NaN]",
                "[1e30,2]",
            )
        },
    }
    data_dir = write_payload_bodies(tmp_path, expected)
    assert to_sorted_pandas(
        plans.payload_audit(spark, data_dir), "payload_id"
    ).status.tolist() == list(expected.values())
    assert jobs.payload_ticks(spark, data_dir, str(tmp_path / "out")).count() == 3
    quarantine = to_sorted_pandas(
        read_parquet(spark, tmp_path / "out" / "payload_ticks").where(
            "quarantined = 'true'"
        ),
        "payload_id",
    )
    assert quarantine.body.tolist() == [
        body for body, status in expected.items() if status == "bad_body"
    ]


@pytest.mark.parametrize(
    "ending",
    [
        ",null]}",
        ",null]} <html>",
        ',null],"x":[1',
        ',{"seal":"0"}]}',
        "]}",
        '],"items":[1,{}',
    ],
)
def test_parsers_reject_trailing_text_after_json_object(spark, ending):
    def make_df(table, *rows):
        return spark.createDataFrame(made_up.make_arrow_table(table, rows))

    payload = made_up.make_payload(
        0, "A", 2, [], body='{"prices":[[1000,1.5]],"total_volumes":[]}' + ending
    )
    assert parse_payloads(make_df(CHART_PAYLOADS, payload)).first().status == "bad_body"
    assert parse_quotes(
        make_df(SPOT_QUOTES, (0, at(0), '{"a":{"usd":1}}' + ending))
    ).isEmpty()
    record = made_up.make_record(0, "A", 0)
    assert (
        not parse_records(
            make_df(PREDICTION_RECORDS, record | {"body": record["body"] + ending})
        )
        .first()
        .is_valid
    )


def test_parses_record_timestamp_without_seconds(spark):
    record = made_up.make_record(0, "A", 0, generated_at="2024-01-01T05:35+05:30")
    parsed = parse_records(
        spark.createDataFrame(made_up.make_arrow_table(PREDICTION_RECORDS, [record]))
    )
    assert records(parsed.select("generated_at")) == [(at(5),)]


def test_candle_csv_load_validates_each_field(spark, tmp_path):
    fields = "2024-01-01 00:00:00+00:00,1,2.,.5,+1.5E0,,2024-01-01 05:59:59.999+05:00,7,NaN,-3".split(
        ","
    )

    def make_line(index=0, text=fields[0]):
        return ",".join([*fields[:index], text, *fields[index + 1 :]])

    invalid_timestamps = (
        "2024-02-30 00:00:00+00:00",
        "2024-01-01 24:00:00+00:00",
        "2024-01-01 00:00:00",
        "2024-01-01",
        "",
    )
    expected = {
        **dict.fromkeys(
            [make_line(), make_line() + "\r", " \t" + make_line().replace(",", " ,\t")],
            "ok",
        ),
        **dict.fromkeys([make_line(7, ""), make_line(7, "NaN")], "ok"),
        **dict.fromkeys([None, "", " \r"], "blank"),
        **dict.fromkeys([",".join(CANDLE_SCHEMA), " open_time "], "header"),
        **dict.fromkeys(
            [make_line() + ",", make_line()[:-3], "open_times,1", ",", " "], "bad"
        ),
        **{make_line(0, timestamp): "bad" for timestamp in invalid_timestamps},
        **{
            make_line(1, number): "bad"
            for number in ("#ERR", "nan", "Infinity", "1d", "1e", ".", "1 2", "٣")
        },
        **{make_line(7, count): "bad" for count in ("7.0", "-7", str(2**63))},
    }
    data_dir = made_up.write_source_rows(
        tmp_path, CANDLE_LINES, [(n, "A", text) for n, text in enumerate(expected)]
    )
    loaded = records(
        jobs.candle_csv_load(spark, data_dir, str(tmp_path / "out")), "line_id"
    )
    assert [row[2] for row in loaded] == list(expected.values())
    expected_values = (
        at(0),
        1,
        2,
        0.5,
        1.5,
        None,
        at(60) - timedelta(milliseconds=1),
        7,
        None,
        -3,
    )
    assert {row[3:] for row in loaded[:3]} == {expected_values}
    assert {row[3:] for row in loaded if row[2] != "ok"} == {(None,) * 10}
    quarantine = to_sorted_pandas(
        read_parquet(spark, tmp_path / "out" / "candle_lines").where("status = 'bad'"),
        "line_id",
    )
    assert quarantine.line.tolist() == [
        text for text, status in expected.items() if status == "bad"
    ]


def test_quotes_require_numeric_price_and_keep_last_duplicate_key(spark, tmp_path):
    bodies = [
        '{"a": {"usd": 1}, "error": "x", "list": [{"usd": 1}], "n": 5, '
        '"\\u00c9 \\"": {"usd": 0, "usd_24h_change": -2.5}}',
        '{"a": {"usd": 1}, "b": {"usd": 1, "usd": 3}, "a": {"usd": 2}, "c": {"usd": 1}, "c": null}',
        '{"a": {"usd": "1"}, "b": {"USD": 1}, "c": "{\\"usd\\": 1}", "d": {"usd": 1e-5, "usd_24h_change": "2"}}',
        '{"a": {"usd": 1}, "b": {"us',
        '{"a": {"usd": 1}} trailing',
        None,
    ]
    data_dir = made_up.write_source_rows(
        tmp_path, SPOT_QUOTES, [(n, at(0), body) for n, body in enumerate(bodies)]
    )
    assert records(
        plans.spot_quote_scan(spark, data_dir).drop("fetched_at"), "quote_id", "asset"
    ) == [
        (0, "a", 1, None),
        (0, 'É "', 0, -2.5),
        (1, "a", 2, None),
        (1, "b", 3, None),
        (2, "d", 1e-5, None),
    ]


def test_record_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    text = ' _"quoted"\\ \n\té\U0001f600 ' * 800
    numeric_fields = {
        "latest_close_price": 7,
        "rows_used": 2**60,
        "walk_forward_folds": [1, None],
    }
    rows = [
        made_up.make_record(0, "_A", 0, disclaimer=text, **numeric_fields),
        made_up.make_record(
            1,
            "A",
            0,
            interval=60,
            probability_up="0.5",
            rows_used=1.5,
            walk_forward_folds=[0.5, "1"],
        ),
        made_up.make_record(
            2,
            "",
            0,
            generated_at="2024-01-01T05:30:00.1234567+05:30",
            walk_forward_folds=[],
            extra={},
        ),
        made_up.make_record(3, 17, 0, prediction="up"),
        made_up.make_record(4, "A", 0, generated_at="2024-01-01T00:00:00"),
        made_up.make_record(5, "A", 0, generated_at="2024-13-01T00:00:00Z"),
        made_up.make_record(6, "A", 0)
        | {"body": made_up.make_record(6, "A", 0)["body"] + "\n>>>>>>> theirs"},
    ]
    data_dir = made_up.write_source_rows(tmp_path, PREDICTION_RECORDS, rows)
    parsed = jobs.prediction_record_scan(
        spark, data_dir, str(tmp_path / "out")
    ).orderBy("record_id")
    non_null_fields = [
        {name: value for name, value in row.items() if value is not None}
        for row in parsed.drop("record_id", "published_at").toArrow().to_pylist()
    ]
    base_fields = {"is_valid": True, "generated_at": at(0), "symbol": "A"}
    assert non_null_fields[0] == base_fields | numeric_fields | {
        "symbol": "_A",
        "disclaimer": text,
    }
    assert non_null_fields[1] == base_fields
    truncated_ts = at(0) + timedelta(microseconds=123_456)
    assert non_null_fields[2] == base_fields | {
        "symbol": "",
        "generated_at": truncated_ts,
        "walk_forward_folds": [],
    }
    assert non_null_fields[3:] == [{"is_valid": False}] * 4
    quarantine = to_sorted_pandas(
        read_parquet(spark, tmp_path / "out" / "records").where("NOT is_valid"),
        "record_id",
    )
    assert quarantine.body.tolist() == [row["body"] for row in rows[3:]]


def test_series_settings_parses_requested_intervals(spark, tmp_path):
    expected = {
        **{"7m": 7, "4h": 240, " 30 m": 30, "05m": 5, "9999h": 599_940},
        **dict.fromkeys([None, "", "1d", "15M", "1h ", "5m\n"], 15),
        **dict.fromkeys(["1.5h", "0m", "-5m", "m", "10000m", "\t5m", "٥m"], None),
    }
    data_dir = made_up.write_source_rows(
        tmp_path,
        WATCHLIST,
        [(f"{n:02d}", None, text, 0, None) for n, text in enumerate(expected)],
    )
    settings = [
        row[1:] for row in records(plans.series_settings(spark, data_dir), "symbol")
    ]
    assert settings == [
        (minutes, minutes is not None, 6000, 400) for minutes in expected.values()
    ]


def test_standalone_json_files_parse_like_source_table_rows(spark, tmp_path):
    for directory in ("charts", "records"):
        (tmp_path / directory).mkdir()
    (tmp_path / "charts" / "A+B C_30.json").write_text(
        made_up.make_payload(0, "", 0, [5, 6])["body"]
    )
    (tmp_path / "records" / "latest.json").write_text(
        made_up.make_record(0, "A", 9, prediction="up")["body"]
    )
    ticks = jobs.payload_ticks(spark, str(tmp_path / "charts"), loose_files=True).drop(
        "payload_id"
    )
    assert records(ticks, "ts") == [
        ("A+B C", 30, at(0), 5, 10),
        ("A+B C", 30, at(60), 6, 11),
    ]
    parsed = jobs.prediction_record_scan(
        spark, str(tmp_path / "records"), loose_files=True
    )
    assert records(parsed.select("symbol", "generated_at", "prediction")) == [
        ("A", at(9), "up")
    ]


def test_csv_deduplication_keeps_last_line_across_file_splits(spark, tmp_path):
    bars = [
        *made_up.bars("A", [1.0] * 60),
        *reversed(made_up.bars("A", range(100, 160))),
    ]
    lines = [
        ",".join(CANDLE_SCHEMA),
        *(",".join(str(bar[name]) for name in CANDLE_SCHEMA) for bar in bars),
    ]
    (tmp_path / "A.B.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    features = to_sorted_pandas(
        jobs.feature_export(session, str(tmp_path), loose_files=True), "open_time"
    )
    assert set(features.symbol) == {"A.B"}
    assert features.close.tolist() == list(range(149, 160))
