"""Explicit schemas for tables that are loaded or appended to. Derived tables get theirs from their query plans."""

STATION_SCHEMA = """
    station_id bigint, station_name string, city string, county string, state string, zip_code string,
    connector_type string, power_level_kw bigint, network string, num_ports bigint, status string,
    latitude decimal(10,6), longitude decimal(10,6), last_updated timestamp_ntz"""
STATION_CHANGE_SCHEMA = f"change_seq bigint, cdc_action string, is_update boolean, captured_at timestamp_ntz, {STATION_SCHEMA}"

RUN_EVENT_SCHEMA = """
    job_name string, layer string, source_table string, target_table string, operation string,
    rows_affected bigint, status string, error_message string, started_at timestamp_ntz,
    completed_at timestamp_ntz"""

SCHEMAS = {
    "registration_files": "file_name string, uploaded_at timestamp_ntz, content string",
    "loaded_files": "source_file_name string",
    "registration_staging": """
        source_file_name string, doc_index bigint, record_count bigint, is_corrupt boolean,
        loaded_at timestamp_ntz, header array<string>, data array<array<string>>, corrupt_text string""",
    "raw_registrations": """
        source_file_name string, source_file_row bigint, loaded_at timestamp_ntz, raw_data array<string>""",
    "station_source": STATION_SCHEMA,
    "station_state": f"{STATION_SCHEMA}, merged_at timestamp_ntz, is_deleted boolean",
    "station_changes": STATION_CHANGE_SCHEMA,
    "station_captured_changes": STATION_CHANGE_SCHEMA,
    "station_merge_ledger": "station_id bigint, insert_seq bigint, update_seq bigint, delete_seq bigint",
    "station_inserts": "insert_id bigint, received_at timestamp_ntz, payload string",
    "dq_history": """
        dq_id bigint, check_name string, table_name string, layer string, check_type string,
        rows_checked bigint, rows_failed bigint, pass_rate decimal(5,2), status string,
        threshold decimal(5,2), checked_at timestamp_ntz, details string""",
    "dq_alerts": """
        dq_id bigint, check_name string, table_name string, layer string, status string, rows_failed bigint,
        checked_at timestamp_ntz, message string""",
    "dq_hourly_digests": """
        hour_start timestamp_ntz, layer string, warnings bigint, failures bigint, check_names array<string>,
        last_checked_at timestamp_ntz""",
    "dq_daily_results": """
        load_date date, rows_checked bigint, blank_vins bigint, blank_makes bigint,
        make_pass_rate decimal(5,2), make_status string, vin_status string""",
    "dead_letters": """
        dlq_id bigint, layer string, source_table string, failed_check string, raw_record string,
        failure_reason string, quarantined_at timestamp_ntz, redriven_at timestamp_ntz, redriven_by string,
        status string""",
    "dead_letter_fixes": """
        fix_id bigint, dlq_id bigint, fixed_record string, submitted_by string, submitted_at timestamp_ntz""",
    "asked_questions": "question_id bigint, question string, asked_at timestamp_ntz",
    "run_events": RUN_EVENT_SCHEMA,
    "run_log": f"log_id string, {RUN_EVENT_SCHEMA}, duration_seconds bigint, executed_by string",
}
