"""Vehicle registrations on their way from positional bronze records to silver and the gold fact."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.numbers import sentinel_to_null
from voltlake.functions.text import title_case, upper_trim
from voltlake.operators.cleanse import Field, project_positional, require_keys
from voltlake.operators.dedupe import latest_per_key

# Layout of the registry extract. Positions 0 to 7 hold export metadata. A range or price of 0 means unknown.
RECORD_WIDTH = 25
FIELDS = (
    Field("vin", 8, max_length=10),
    Field("county", 9, clean=upper_trim),
    Field("city", 10, clean=title_case),
    Field("state", 11, clean=F.upper),
    Field("zip_code", 12, max_length=10),
    Field("model_year", 13, is_integer=True),
    Field("make", 14, clean=upper_trim),
    Field("model", 15, clean=upper_trim),
    Field("ev_type", 16, max_length=100),
    Field("cafv_eligibility", 17, max_length=200),
    Field("electric_range", 18, is_integer=True, clean=sentinel_to_null),
    Field("base_msrp", 19, is_integer=True, clean=sentinel_to_null),
    Field("legislative_district", 20, is_integer=True),
    Field("dol_vehicle_id", 21, max_length=20),
    Field("vehicle_location", 22, max_length=200),
    Field("electric_utility", 23, max_length=200),
    Field("census_tract", 24, max_length=20),
)
POSITIONS = {field.name: field.position for field in FIELDS}

# The two vehicle type labels used by the registry.
BATTERY_ELECTRIC = "Battery Electric Vehicle (BEV)"
PLUG_IN_HYBRID = "Plug-in Hybrid Electric Vehicle (PHEV)"

# Deduplication keeps the latest load. Rows in a load share a timestamp, so lineage and then content break ties.
LOAD_ORDER = ("loaded_at", "source_file_name", "source_file_row", "raw_data")
SILVER_COLUMNS = (*POSITIONS, "source_file_name", "loaded_at")


def raw_field(name: str) -> Column:
    """Return a field's raw string value from a bronze record."""
    return F.get("raw_data", POSITIONS[name])


def usual_record(get_field_value: Callable[[str], Column]) -> Column:
    """Build a record in the standard layout from each field's string value, leaving the export metadata null."""
    values = {position: get_field_value(name) for name, position in POSITIONS.items()}
    return F.array(
        *[values.get(position, F.lit(None)) for position in range(RECORD_WIDTH)]
    )


def registration_key() -> list[Column]:
    """Return a registration's natural key. Values are raw strings, so ``2021`` and ``2021.0`` are different years."""
    return [raw_field("vin"), raw_field("model_year")]


def filter_non_null_vin(bronze: DataFrame) -> DataFrame:
    """Keep rows with a non-null VIN, as silver requires. Empty VINs are quarantined but still pass this filter."""
    return require_keys(bronze, raw_field("vin"))


def latest_records(bronze: DataFrame, keys: list[Column] | None = None) -> DataFrame:
    """Return the latest bronze row per key, which defaults to VIN and model year."""
    return latest_per_key(bronze, keys or registration_key(), LOAD_ORDER)


def with_clean_fields(records: DataFrame, strict: bool = False) -> DataFrame:
    return project_positional(records, "raw_data", FIELDS, strict)


def clean_registrations(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Build silver with one row per VIN and model year. Rows are deduplicated in a single shuffle, then cleaned.

    With ``strict``, an invalid number or an overlong string in a retained row fails the job.
    """
    return with_clean_fields(
        latest_records(filter_non_null_vin(bronze)), strict
    ).selectExpr(*SILVER_COLUMNS)


def clean_registrations_by_vehicle(bronze: DataFrame) -> DataFrame:
    """Build silver with one row per registry id. Source VINs have only ten characters, so vehicles can share one."""
    vehicle_id = raw_field("dol_vehicle_id")
    deduplicated = latest_records(
        filter_non_null_vin(bronze).where(vehicle_id != ""), [vehicle_id]
    )
    return with_clean_fields(deduplicated).selectExpr(*SILVER_COLUMNS)


def fact_registrations(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the gold fact table from all silver rows, adding the short type and clean-fuel incentive eligibility.

    Any type other than exactly ``BATTERY_ELECTRIC`` is classified as a hybrid; a quality check reports unknown types.
    The eligibility match is case-sensitive, so "Not eligible" evaluates to false.
    """
    return silver.selectExpr(
        "vin",
        "dol_vehicle_id",
        "make",
        "model",
        "model_year",
        "ev_type",
        "cafv_eligibility",
        "electric_range",
        "base_msrp",
        "city",
        "county",
        "state",
        "zip_code",
        "legislative_district",
        "electric_utility",
        "census_tract",
        "vehicle_location",
        f"if(ev_type = '{BATTERY_ELECTRIC}', 'BEV', 'PHEV') AS ev_type_short",
        "contains(cafv_eligibility, 'Eligible') IS TRUE AS is_cafv_eligible",
        "loaded_at AS registered_at",
        *extra_columns,
    )


def dim_models(fact: DataFrame) -> DataFrame:
    """Return one row per make, model and type, with a hash of the three as a stable surrogate key."""
    models = fact.select("make", "model", "ev_type_short").distinct()
    return models.select(
        F.md5(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).alias(
            "model_key"
        ),
        "*",
    )
