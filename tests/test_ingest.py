"""Test ingestion from the landing area into bronze. The corrupt files are synthetic test data."""

import gzip
import json

import pytest

from tests.support import (
    EARLIER,
    NOW,
    bronze_row,
    make_extract_json,
    create_df,
    write_landing_file,
    collect_sorted_rows,
    started_stages,
    collect_sorted_values,
)
from voltlake.jobs.load import load_files, load_landing_folder, load_new_files
from voltlake.plans.registrations import raw_field
from voltlake.sources.landing import (
    land_uploads,
    list_landed_paths,
    list_landing_files,
    open_files,
    read_landing_files,
)
from voltlake.sources.warehouse import Warehouse
from voltlake.streaming.loads import ingest_files


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing area"


def bronze_vins(warehouse) -> list[str]:
    return collect_sorted_values(
        warehouse.read("raw_registrations").select(raw_field("vin").alias("vin")), "vin"
    )


def create_uploads_df(spark, contents: dict[str, str]):
    rows = [
        {"file_name": name, "uploaded_at": EARLIER, "content": text}
        for name, text in contents.items()
    ]
    return create_df(spark, "registration_files", rows)


def test_arbitrary_file_names_stay_inside_landing_root_and_round_trip(
    spark, tmp_path, landing
):
    names = [
        "a/b.json",
        "a",
        "a/",
        "a//b",
        "a/b.json/c",
        "../out.json",
        "/abs.gz",
        "",
        ".",
        "_x/.y",
        "a b+c%41%~",
    ]
    names += [
        "é:*?[]{}\\\n.json",
        "x._COPYING_",
        "long" * 99 + ".gz",
        "x" * 199 + ".gz",
        "k=v/part.bz2",
    ]
    assert land_uploads(
        create_uploads_df(spark, {name: f"text of {name}" for name in names}),
        str(landing),
    ) == len(names)

    assert [path.name for path in tmp_path.iterdir()] == [landing.name]
    assert (landing / "a/b.json").read_text() == "text of a/b.json"
    assert collect_sorted_values(
        list_landing_files(spark, str(landing)), "file_name"
    ) == sorted(names)
    assert collect_sorted_rows(read_landing_files(spark, str(landing), ".")) == sorted(
        (n, f"text of {n}") for n in names
    )


def test_upload_does_not_overwrite_existing_file(spark, landing):
    land_uploads(create_uploads_df(spark, {"a.json.gz": "first"}), str(landing))
    assert (
        land_uploads(create_uploads_df(spark, {"a.json.gz": "second"}), str(landing))
        == 0
    )
    assert gzip.decompress((landing / "a.json.gz").read_bytes()) == b"first"


def test_listing_and_loading_can_be_filtered_by_folder(spark, warehouse, landing):
    for folder, vin in (
        ("registrations/2026/04", "APRIL"),
        ("registrations/2026/05", "MAY"),
        ("other/2026/05", "X"),
    ):
        write_landing_file(landing, f"{folder}/100%+.json", make_extract_json(vin))
    listing_df = list_landing_files(spark, str(landing), "registrations/2026/05/")
    assert collect_sorted_rows(listing_df, "file_name", "folder_month") == [
        ("registrations/2026/05/100%+.json", 5)
    ]
    assert list_landing_files(spark, str(landing), "absent").isEmpty()

    assert (
        load_files(
            warehouse,
            read_landing_files(spark, str(landing), "registrations/2026/04"),
            NOW,
        )
        == 1
    )
    assert (
        load_files(
            warehouse,
            read_landing_files(spark, str(landing), "registrations/1999"),
            NOW,
        )
        == 0
    )
    assert bronze_vins(warehouse) == ["APRIL"]


def test_file_size_lookups_for_large_folder_are_distributed_across_all_tasks(
    spark, landing, monkeypatch
):
    monkeypatch.setattr("voltlake.sources.landing.PATHS_AT_ONCE", 7)
    num_tasks = spark.sparkContext.defaultParallelism
    sizes = {
        f"registrations/2026/05/{size}.json": size for size in range(30 * num_tasks)
    }
    for name, size in sizes.items():
        write_landing_file(landing, name, "x" * size)
    listing_rows = (
        list_landing_files(spark, str(landing))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row.file_name, row.size_bytes) for row in listing_rows) == sorted(
        sizes.items()
    )
    assert len({row.task for row in listing_rows}) == num_tasks


def test_invalid_utf8_is_replaced_and_corrupt_files_are_quarantined(
    spark, warehouse, landing
):
    write_landing_file(
        landing,
        "registrations/latin1.json",
        make_extract_json("A?B").encode().replace(b"?", b"\xe9"),
    )
    write_landing_file(
        landing,
        "registrations/unmarked.json",
        gzip.compress(make_extract_json("PACKED").encode()),
    )
    write_landing_file(
        landing,
        "registrations/cut.json.gz",
        gzip.compress(make_extract_json("LOST").encode())[:-12],
    )
    write_landing_file(landing, "registrations/text.json", "export failed")

    assert (
        load_files(
            warehouse, read_landing_files(spark, str(landing), "registrations"), NOW
        )
        == 2
    )
    assert bronze_vins(warehouse) == ["A�B", "PACKED"]
    dead_letters = collect_sorted_rows(
        warehouse.read("dead_letters"), "failure_reason", "raw_record"
    )
    assert [
        (reason, json.loads(raw_record)) for reason, raw_record in dead_letters
    ] == [
        ("Damaged gzip stream", {"source_file_name": "registrations/cut.json.gz"}),
        (
            "Not a valid JSON extract",
            {
                "source_file_name": "registrations/text.json",
                "corrupt_text": "export failed",
            },
        ),
    ]


def test_stream_skips_file_names_already_loaded_by_stream_or_batch(
    spark, warehouse, landing
):
    def ingest() -> int | None:
        return ingest_files(
            warehouse, str(landing), lambda: NOW, files_per_batch=1
        ).finish()

    assert ingest() is None
    existing_df = create_df(
        spark, "raw_registrations", [bronze_row("registrations/0.json", vin="OLD")]
    )
    warehouse.append("raw_registrations", existing_df)
    write_landing_file(landing, "registrations/0.json", make_extract_json("KNOWN"))
    write_landing_file(landing, "registrations/1.json", make_extract_json("ONE", "ONE"))
    assert ingest() == 2

    write_landing_file(landing, "registrations/1.json", make_extract_json("RESENT"))
    write_landing_file(landing, "registrations/2.json", make_extract_json("MANUAL"))
    assert (
        load_new_files(
            warehouse, read_landing_files(spark, str(landing), "registrations"), NOW
        )
        == 1
    )
    version = warehouse.version("raw_registrations")
    assert ingest() == 0
    assert ingest() is None
    assert warehouse.version("raw_registrations") == version
    assert bronze_vins(warehouse) == ["MANUAL", "OLD", "ONE", "ONE"]
    assert collect_sorted_values(
        warehouse.read("registration_staging"), "record_count"
    ) == [1, 2]


def test_already_loaded_files_are_not_reopened(spark, warehouse, landing):
    write_landing_file(landing, "registrations/known.json", make_extract_json("A"))
    assert load_landing_folder(warehouse, str(landing), NOW) == 1
    # Write an invalid checksum file so that any read of the already loaded file fails.
    write_landing_file(
        landing, "registrations/.known.json.crc", b"crc\x00\x00\x00\x02\x00" + bytes(4)
    )
    with pytest.raises(Exception, match="known.json"):
        read_landing_files(spark, str(landing), "registrations").collect()

    write_landing_file(
        landing, "registrations/new [1]{a}*.json", make_extract_json("B")
    )
    assert load_landing_folder(warehouse, str(landing), NOW) == 1
    assert ingest_files(warehouse, str(landing), lambda: NOW).finish() == 0
    assert collect_sorted_rows(
        warehouse.read("run_log"), "job_name", "status", "rows_affected"
    ) == [("load", "SUCCESS", 0)]


def test_bronze_preserves_decimal_literals(spark, warehouse, landing):
    numbers = ["12345678.5", "-0.10", "1E+400", "0.12345678901234567890123", "7"]
    non_numeric_json = r'"a, 1.50]", "\", 2.50,", {"x": [2.50, "3.0"]}'
    write_landing_file(
        landing,
        "registrations/a.json",
        f'{{"data": [[{", ".join(numbers)}], [{non_numeric_json}]]}}',
    )
    write_landing_file(landing, "registrations/b.json", '{"data": [[01.5]]}')
    load_landing_folder(warehouse, str(landing), NOW)
    bronze_rows = collect_sorted_rows(
        warehouse.read("raw_registrations"), "source_file_row", "raw_data"
    )
    assert bronze_rows == [
        (0, numbers),
        (1, ["a, 1.50]", '", 2.50,', '{"x":[2.50,"3.0"]}']),
    ]


def test_load_by_header_reorders_columns_and_reports_drift(spark, warehouse, landing):
    write_landing_file(landing, "registrations/usual.json", make_extract_json("USUAL"))
    write_landing_file(
        landing,
        "registrations/moved.json",
        '{"meta": {"a": 1, "a": 2, "columns": ["x", "vin"]}, "data": [[0, "M"]]}',
    )
    assert [
        load_landing_folder(warehouse, str(landing), NOW, by_header=True)
        for _ in range(2)
    ] == [2, 0]
    assert bronze_vins(warehouse) == ["M", "USUAL"]
    drift = collect_sorted_rows(
        warehouse.read("header_drift"), "source_file_name", "moved_fields"
    )
    assert drift == [("registrations/moved.json", ["vin"])]


def test_default_session_ingests_and_restarts_without_one_task_per_file(
    spark, tmp_path, landing
):
    default_session = spark.newSession()
    for key in (
        "spark.sql.files.openCostInBytes",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    ):
        default_session.conf.unset(key)
    original_conf = default_session.conf.getAll
    max_tasks = max(2 * spark.sparkContext.defaultParallelism, 16)
    vins = [f"V{i:05d}" for i in range(10 * max_tasks)]
    for vin in vins:
        write_landing_file(
            landing, f"registrations/2026/05/{vin}.json", make_extract_json(vin)
        )
    warehouse = Warehouse(default_session, str(tmp_path / "warehouse"))
    with started_stages(spark) as stages:
        assert ingest_files(warehouse, str(landing), lambda: NOW).finish() == len(vins)
        assert ingest_files(warehouse, str(landing), lambda: NOW).finish() is None
    assert bronze_vins(warehouse) == vins
    assert max(stage.numTasks() for stage in stages) <= max_tasks
    assert default_session.conf.getAll == original_conf


def test_file_stream_runs_in_caller_session(spark, warehouse, landing):
    query = ingest_files(warehouse, str(landing), interval="1 hour").query
    try:
        assert query.id in [active_query.id for active_query in spark.streams.active]
    finally:
        query.stop()


def test_opening_mounted_files_does_not_collect_paths_to_driver(
    spark, landing, monkeypatch
):
    monkeypatch.setattr("voltlake.sources.landing.BYTES_AT_ONCE", 20, raising=False)
    contents = {f"registrations/ü {i}[a].json": f"text {i}" for i in range(50)}
    for name, text in contents.items():
        write_landing_file(landing, name, text)
    paths_df = list_landed_paths(spark, str(landing), "registrations")
    with started_stages(spark) as stages:
        files_df = open_files(paths_df, str(landing))
    assert not stages
    assert dict(collect_sorted_rows(files_df)) == contents


def test_files_on_hadoop_only_filesystem_are_opened_in_batches(
    spark, warehouse, landing, monkeypatch
):
    monkeypatch.setattr("voltlake.sources.landing.PATHS_AT_ONCE", 2)
    for vin in "ABCDE":
        write_landing_file(landing, f"registrations/{vin}.json", make_extract_json(vin))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.uploads.link./in", landing.parent.as_uri()
    )
    assert (
        ingest_files(
            warehouse, f"viewfs://uploads/in/{landing.name}", lambda: NOW
        ).finish()
        == 5
    )
    assert bronze_vins(warehouse) == list("ABCDE")
