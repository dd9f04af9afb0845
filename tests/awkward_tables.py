"""Small input tables that cover edge cases. All values are synthetic, including the malformed JSON."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import (
    EARLIER,
    NOW,
    bronze_row,
    make_change_row,
    make_extract_json,
    record,
    make_station_row,
    write_file,
)
from voltlake.plans.registrations import PLUG_IN_HYBRID, POSITIONS

# Falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 900_000)
HEADER = [f"bookkeeping_{index}" for index in range(8)] + list(POSITIONS)


def _bronze_rows() -> list[dict]:
    numeric_strings = [
        "2021.0",
        " 2021 ",
        "\t2021",
        "2020.5",
        "-0.5",
        "0.4",
        "n/a",
        "",
        "1e3",
        "12.",
        "9" * 19,
        "+7",
        None,
    ]
    cities = [
        "sedro-WOOLLEY",
        " o'fallon ",
        "st. élan",
        "a\tb",
        "a b",
        "1st-ave",
        "",
        " ",
        None,
        "a- b",
        "電",
    ]
    return [
        *[
            bronze_row(
                vin="YEARS", model_year=text, electric_range=text, base_msrp=text
            )
            for text in numeric_strings
        ],
        *[
            bronze_row(vin=f"CITY{i}", city=city, dol_vehicle_id=str(i))
            for i, city in enumerate(cities)
        ],
        *[
            bronze_row(
                vin=f"V{i}", model_year=str(2009 + i % 18), dol_vehicle_id=str(i // 2)
            )
            for i in range(40)
        ],
        *[bronze_row(vin="TIE", model=model) for model in ("A", "B", None, "B")],
        *[
            bronze_row(vin="MOVES", city=city, loaded_at=ts)
            for city, ts in (("Old", None), ("New", DST_GAP_TIMESTAMP))
        ],
        *[
            bronze_row(vin=vin, make=make)
            for vin in (None, "", " ")
            for make in (None, "", " ")
        ],
        bronze_row(
            vin="TOO LONG A VIN",
            zip_code=" 98001-1234567",
            ev_type=PLUG_IN_HYBRID,
            county="Birch",
        ),
        bronze_row(
            vin="NOWHERE",
            state=None,
            county=None,
            ev_type=None,
            cafv_eligibility=None,
            zip_code=None,
        ),
        bronze_row(
            vin="PADDED",
            state=" wa",
            cafv_eligibility="Not eligible",
            electric_range="1001",
        ),
        bronze_row(
            vin="OTHER",
            state="or",
            vehicle_location="POINT (179.99 0)",
            dol_vehicle_id=None,
        ),
        bronze_row(
            vin="POLE",
            state="or",
            vehicle_location="POINT (10 89.9)",
            dol_vehicle_id="",
        ),
        bronze_row(
            vin="OFF",
            vehicle_location="POINT (47 -122)",
            file="registrations/2026/05/known.json",
        ),
        bronze_row() | {"raw_data": []},
        bronze_row() | {"raw_data": record(vin="SHORT")[:10]},
        bronze_row() | {"raw_data": [*record(vin="WIDE"), "extra"]},
    ]


def _registration_file_rows() -> list[dict]:
    shifted_extract = {
        "meta": {"columns": ["added", *HEADER[:-1]]},
        "data": [["x", *record(vin="SHIFTED")], ["short"]],
    }
    contents = {
        "plain.json": make_extract_json("NEW1", "NEW1", "V3"),
        "packed.json.gz": f'[{make_extract_json("NEW2")},\n {{"data": null}}, {{}}, {make_extract_json("NEW3")}]',
        "shifted.json": json.dumps(shifted_extract),
        "values.json": '{"meta": 5, "data": [[1, null, {"a": [true]}, "\\u00e9\\n"], []]}',
        "bad header.json": '{"meta": {"columns": ["vin", 1]}, "data": [["A"]]}',
        "known.json": make_extract_json("IGNORED"),
        "empty.json": "",
        "blank.json.gz": " \n",
        "no documents.json": "[]",
        "cut.json": make_extract_json("CUT")[:-3],
        "trailing.json": make_extract_json("TRAILING") + " and more",
        "two roots.json": f'{make_extract_json("A")},{make_extract_json("B")}',
        "scalar.json": "5",
        "null document.json": f'[{make_extract_json("A")}, null]',
        "flat data.json": '{"data": [["a"], "b"]}',
        "null record.json": '{"data": [null]}',
        "quotes.json": "{'data': []}",
        "_hidden/../é 100%+*:.bz2": make_extract_json("ODDNAME"),
    }
    uploads = [
        (f"registrations/2026/05/{name}", EARLIER, content)
        for name, content in contents.items()
    ]
    uploads += [
        ("registrations/2026/05/plain.json", NOW, make_extract_json("RESENT")),
        ("registrations/2026", EARLIER, make_extract_json("NOFOLDER")),
        ("registrations_old/2026/05/other.json", EARLIER, make_extract_json("FOREIGN")),
        ("loose", EARLIER, "x"),
    ]
    return [
        {"file_name": name, "uploaded_at": ts, "content": content}
        for name, ts, content in uploads
    ]


def _station_tables() -> dict[str, list[dict]]:
    state = [
        *[
            make_station_row(i, power_level_kw=kw)
            for i, kw in enumerate([0, 1, 19, 20, 149, 150, 500, 501, -5], 1)
        ],
        make_station_row(None),
        make_station_row(None, power_level_kw=0),
        make_station_row(None, power_level_kw=0),
        make_station_row(
            10, num_ports=None, network=None, city=" SEDRO-woolley ", state="wa"
        ),
        make_station_row(11, num_ports=0, city="New", network=" Zap "),
        *[
            make_station_row(12, num_ports=ports, merged_at=ts)
            for ports, ts in ((1, None), (7, EARLIER), (None, EARLIER))
        ],
        make_station_row(13, is_deleted=True),
        make_station_row(14, is_deleted=None),
        make_station_row(
            15,
            state="ZZ",
            longitude=Decimal("-179.99"),
            latitude=Decimal(0),
            power_level_kw=350,
        ),
        make_station_row(
            16, longitude=Decimal(-170), latitude=Decimal("89.9"), city="Pole"
        ),
        make_station_row(17, longitude=None),
    ]
    changes = [
        make_change_row(1, 2, "DELETE"),
        make_change_row(2, 2, "INSERT", network="Back"),
        make_change_row(3, 12, "DELETE", True),
        *[make_change_row(4, 12, "INSERT", True, network=None, city="New")] * 2,
        make_change_row(5, 13, "INSERT", True, power_level_kw=200),
        make_change_row(6, 20, "DELETE"),
        make_change_row(7, 21, "DELETE"),
        make_change_row(8, 21, "INSERT", network="First"),
        make_change_row(9, 21, "INSERT", network="Second"),
        make_change_row(10, 22, "INSERT", True),
        make_change_row(11, 22, "DELETE"),
        make_change_row(12, 3, "insert", True, network="Ignored"),
        make_change_row(13, 14, "INSERT"),
    ]
    source = [
        make_station_row(3),
        make_station_row(4, network=None, city="brook"),
        make_station_row(12),
        make_station_row(14),
        make_station_row(22),
        make_station_row(30),
    ]
    return {
        "station_state": state,
        "station_changes": changes,
        "station_source": source,
    }


def _station_insert_rows() -> list[dict]:
    required_fields = (
        "station_name",
        "city",
        "county",
        "state",
        "zip_code",
        "connector_type",
    )
    valid_payload = {"station_id": 1, "power_level_kw": 50} | {
        name: "ab" for name in required_fields
    }
    overrides = [
        {},
        {"num_ports": None, "status": None, "last_updated": None, "remark": "x"},
        {
            "power_level_kw": "7.5",
            "num_ports": -2.5,
            "latitude": 47.1234565,
            "last_updated": "2026-03-08 02:30:00",
        },
        {"station_id": None, "state": "WAS", "num_ports": "two"},
        {"latitude": 10000, "last_updated": "2026-02-30 00:00:00"},
        {
            "station_id": 2**63,
            "station_name": "é" * 200,
            "network": "x" * 101,
            "last_updated": "2026-05-01",
        },
    ]
    payloads = [json.dumps(valid_payload | override) for override in overrides]
    payloads += [
        "{}",
        "[]",
        "null",
        "",
        '{"station_id": 1',
        json.dumps(valid_payload) + "}",
    ]
    return [
        {"insert_id": i, "received_at": EARLIER, "payload": payload}
        for i, payload in enumerate(payloads)
    ]


def _dq_history_rows() -> list[dict]:
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        None,
        DST_GAP_TIMESTAMP,
        EARLIER,
        EARLIER,
        NOW - hour - microsecond,
        NOW - hour,
        NOW,
        NOW + hour,
    ]
    statuses = ["WARN", "FAIL", "PASS", "WARN", "warn", "FAIL", "WARN"]
    return [
        {
            "dq_id": i,
            "check_name": ("NULL_VIN_CHECK", "OTHER", "THIRD")[i % 3],
            "table_name": "raw_registrations",
            "layer": "SILVER" if i % 11 == 0 else "BRONZE",
            "check_type": "NULL_CHECK",
            "rows_failed": i % 5 or None,
            "status": statuses[i % len(statuses)],
            "checked_at": timestamps[i % len(timestamps)],
        }
        for i in range(60)
    ]


def _dead_letter_tables() -> dict[str, list[dict]]:
    indented_json = json.dumps(record(vin=None, make=" "), indent=2)
    records = [
        indented_json,
        json.dumps(record(vin="", make=" ")) + " junk",
        "not json",
        "[1]",
        "{}",
    ]
    timestamps = [
        None,
        NOW - timedelta(days=180),
        NOW - timedelta(days=180, microseconds=1),
        DST_GAP_TIMESTAMP,
    ]
    statuses = ["QUARANTINED"] * 9 + [
        "REDRIVEN",
        "REDRIVEN",
        "REDRIVEN",
        "DISCARDED",
        None,
    ]
    dead_letters = [
        {
            "dlq_id": i,
            "layer": "GOLD" if i == 8 else "BRONZE",
            "source_table": "registrations_fact" if i == 8 else "raw_registrations",
            "failed_check": "NULL_VIN_CHECK",
            "raw_record": records[i % len(records)],
            "quarantined_at": timestamps[i % len(timestamps)],
            "redriven_at": EARLIER if status == "REDRIVEN" else None,
            "status": status,
        }
        for i, status in enumerate(statuses)
    ]
    valid_record = json.dumps(record(vin="TIE", model="Fixed"))
    fixes = [
        *[(dlq_id, valid_record, EARLIER) for dlq_id in (0, 1, 2, 8, 9, 13, 99)],
        (1, json.dumps(record(make="")), NOW),
        (2, "broken", None),
        (3, json.dumps([0, *record()[1:]]), EARLIER),
        (4, None, EARLIER),
        (5, valid_record + "]", EARLIER),
    ]
    return {
        "dead_letters": dead_letters,
        "dead_letter_fixes": [
            {
                "fix_id": i,
                "dlq_id": dlq_id,
                "fixed_record": fixed_record,
                "submitted_at": ts,
            }
            for i, (dlq_id, fixed_record, ts) in enumerate(fixes)
        ],
    }


def _job_event_rows() -> list[dict]:
    return [
        {
            "job_name": job,
            "layer": "BRONZE",
            "operation": "MERGE",
            "rows_affected": i % 3 or None,
            "status": "FAILED" if i % 4 == 0 else "SUCCESS",
            "started_at": DST_GAP_TIMESTAMP,
            "completed_at": (
                None
                if seconds is None
                else DST_GAP_TIMESTAMP + timedelta(seconds=seconds)
            ),
        }
        for job, durations in {
            "even": [0.2, 5, 5, 3600],
            "odd": [0, -3, 1, 9, None, 1],
            "none": [None],
        }.items()
        for i, seconds in enumerate(durations)
    ]


def write_edge_case_tables(output_dir: Path) -> None:
    tables = {
        "raw_registrations": _bronze_rows(),
        "registration_files": _registration_file_rows(),
        "station_inserts": _station_insert_rows(),
        "dq_history": _dq_history_rows(),
        "run_events": _job_event_rows(),
        **_station_tables(),
        **_dead_letter_tables(),
    }
    for name, rows in tables.items():
        write_file(output_dir / f"{name}.parquet", name, rows)
