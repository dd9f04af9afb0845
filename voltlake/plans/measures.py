"""Named measures over the registration fact table. Marts and ad-hoc queries share these definitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.numbers import percent
from voltlake.operators.statistics import share_of_total

AGGREGATES = {
    "registrations": "count(*)",
    "bev_count": "count_if(ev_type_short = 'BEV')",
    "phev_count": "count_if(ev_type_short = 'PHEV')",
    "cafv_eligible_count": "count_if(is_cafv_eligible)",
    "avg_range": "avg(electric_range)",
    "avg_msrp": "avg(base_msrp)",
    "unique_makes": "count(DISTINCT make)",
    "unique_models": "count(DISTINCT model)",
    "states_present": "count(DISTINCT state)",
    "counties_present": "count(DISTINCT county)",
    "earliest_year": "min(model_year)",
    "latest_year": "max(model_year)",
}
# Counts as a percentage of their own group's registrations.
GROUP_SHARES = {
    "bev_percentage": "bev_count",
    "cafv_eligible_pct": "cafv_eligible_count",
}
# A group's registrations as a percentage of all registrations that match the filter.
MARKET_SHARE = "market_share_pct"
MEASURES = (*AGGREGATES, *GROUP_SHARES, MARKET_SHARE)

# Measure names, or a mapping from output column name to measure name.
MeasureSelection = Sequence[str] | Mapping[str, str]


def _resolve_measures(measures: MeasureSelection) -> dict[str, str]:
    selected = (
        dict(measures)
        if isinstance(measures, Mapping)
        else {name: name for name in measures}
    )
    if unknown := sorted(set(selected.values()) - set(MEASURES)):
        raise ValueError(f"unknown measures {unknown}; choose from {list(MEASURES)}")
    return selected


def _aggregate(measure: str) -> Column:
    if measure in GROUP_SHARES:
        return percent(
            _aggregate(GROUP_SHARES[measure]), _aggregate("registrations"), 1
        )
    return F.expr(AGGREGATES["registrations" if measure == MARKET_SHARE else measure])


def query_metrics(
    fact: DataFrame,
    measures: MeasureSelection,
    by: Sequence[Column | str] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Compute the selected measures for each ``by`` group, over the fact rows that match ``where``."""
    selected = _resolve_measures(measures)
    filtered = fact if where is None else fact.where(where)
    groups = filtered.groupBy(*by).agg(
        *[_aggregate(measure).alias(name) for name, measure in selected.items()]
    )
    share_columns = [
        name for name, measure in selected.items() if measure == MARKET_SHARE
    ]
    return groups.withColumns(
        {name: share_of_total(groups, name) for name in share_columns}
    )


def metrics_with_subtotals(
    fact: DataFrame, measures: MeasureSelection, hierarchy: Sequence[str]
) -> DataFrame:
    """Compute the measures at every level of a hierarchy in a single rollup.

    ``level`` names the finest column that a row is grouped by, or is ``all`` for the grand total. It
    distinguishes subtotal nulls from nulls in the data.
    """
    selected = _resolve_measures(measures)
    depth = len(hierarchy) - F.bit_count(F.grouping_id())
    groups = fact.rollup(*hierarchy).agg(
        F.get(F.lit(["all", *hierarchy]), depth).alias("level"),
        *[_aggregate(measure).alias(name) for name, measure in selected.items()],
    )
    share_columns = [
        name for name, measure in selected.items() if measure == MARKET_SHARE
    ]
    with_shares = groups.withColumns(
        {
            name: share_of_total(groups.where("level = 'all'"), name)
            for name in share_columns
        }
    )
    return with_shares.select("level", *hierarchy, *selected)
