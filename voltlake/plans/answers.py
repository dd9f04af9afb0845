"""Answer analysts' natural-language questions.

Keywords determine a question's topic, vehicle type and ranking. The text after "in" must be a known place, and any
remaining text must be a known make or model. Together they form one filter. A question with any unrecognized word
is rejected, so it may go unanswered but is never misinterpreted.

Filters are deduplicated across questions and evaluated once. The fact table is scanned once and pre-aggregated at
several grains, and each filter is evaluated against the coarsest rollup that can answer it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.joins import lookup_join
from voltlake.operators.ordering import top_k_per_group
from voltlake.plans.marts import PLACE_KEY, REPORTED_YEARS, VEHICLE_MODEL_KEY
from voltlake.sources.scratch import materialize, materialized
from voltlake.sources.tables import create_literal_table

ALL = "All"
NO_ANSWER = "No answer. Ask about adoption, growth, market share, range, incentives or charging, of known names."
NO_DATA_ANSWER = "No answer. There are no such vehicles to work this figure out from."

# Topic -> (keyword regex, metric expression, answer format string). Higher values are always better.
TOPICS = {
    "coverage": (
        "(charging )?coverage",
        "try_divide(1000 * stations, registrations)",
        "%,.1f charging stations per 1,000 vehicles",
    ),
    "stations": (
        "(charging )?stations?|chargers?",
        "stations",
        "%,.0f charging stations",
    ),
    "growth": (
        "(year over year )?grow(th|ing|n)?|grew",
        "100 * try_divide(registrations - year_before, year_before)",
        "%+.1f%% on the model year before",
    ),
    "range": (
        "(average )?(electric )?ranges?",
        "try_divide(miles, known_ranges)",
        "%,.1f miles of range on average",
    ),
    "incentive": (
        "eligible for the clean fuel incentive|(cafv )?eligible",
        "100 * try_divide(eligible, registrations)",
        "%.1f%% qualify for the incentive",
    ),
    "market share": (
        "(market )?share|versus|vs",
        "100 * try_divide(registrations, market)",
        "%.2f%% of the market",
    ),
    "adoption": (
        "evs?|(electric )?vehicles|cars|registrations|popular|how many|number",
        "registrations",
        "%,.0f registrations",
    ),
}
VEHICLE_TYPES = {
    "BEV": "bevs?|battery( electric)?",
    "PHEV": "phevs?|(plug in )?hybrids?",
}
RANKED_KINDS = {
    "year": "(model )?years?",
    "city": "city|cities|towns?",
    "county": "county|counties",
    "state": "states?",
    "model": "models?(?! year)",
    "make": "makes?|manufacturers?|brands?",
}
RANKING_DIRECTIONS = {
    "lowest": "fewest|least|lowest|smallest|shortest|slowest|worst|bottom",
    "highest": "top|most|largest|biggest|highest|longest|fastest|leading|best",
}
STOP_WORD_PATTERN = "what|which|is|are|was|were|has|have|had|the|of|by|there|registered"
YEAR_PATTERN = r"(?<!which |top |bottom )\b(?:in )?(?:model year )?([0-9]{4})\b"
PLACE_BEFORE_VERB_PATTERN = r"^(which (?:[0-9]+ )?\S+)( in .+?)( (?:has|have) .*)"
TOP_K_PATTERN = r"\b(?:which|top|bottom) ([0-9]+)\b"

# Subject kind -> SQL expression for its display name.
PLACES = {
    "state": "state",
    "county": "initcap(county) || ' County, ' || state",
    "city": "city || ', ' || state",
}
VEHICLES = {"make": "make", "model": "make || ' ' || model"}
SUBJECTS = PLACES | VEHICLES | {"year": "'Model year ' || model_year"}

FILTER_COLUMNS = ("place", "vehicle", "vehicle_type", "year")
SCOPE_COLUMNS = (*FILTER_COLUMNS, "kind")
REQUEST_COLUMNS = ("scope_no", "topic", "ranking")
ADDITIVE_MEASURES = {
    "registrations": "count(*)",
    "miles": "sum(double(electric_range))",
    "known_ranges": "count(electric_range)",
    "eligible": "count_if(is_cafv_eligible)",
}
GRAIN_COLUMNS = (*PLACE_KEY, *VEHICLE_MODEL_KEY, "model_year")

# Dimension groups that can be rolled up: flag -> (columns, predicate for the scopes that require the group).
DIMENSION_GROUPS = {
    "by_town": (
        ("county", "city"),
        "kind IN ('county', 'city') OR contains(place, ', ')",
    ),
    "by_vehicle": (
        ("make", "model"),
        f"kind IN ('make', 'model') OR vehicle <> '{ALL}'",
    ),
    "by_year": (("model_year",), f"kind = 'year' OR year <> '{ALL}'"),
}


def numbered_questions(spark: SparkSession, questions: Sequence[str]) -> DataFrame:
    rows = [
        {"question_id": question_id, "question": text}
        for question_id, text in enumerate(questions, 1)
    ]
    return create_literal_table(spark, rows, "question_id bigint, question string")


def _words(text: Column | str) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _match_patterns(patterns: Mapping[str, str]) -> Column:
    matches = [
        F.when(F.col("head").rlike(rf"(?<!\S)({pattern})(?!\S)"), label)
        for label, pattern in patterns.items()
    ]
    return F.array_compact(F.array(*matches))


def _explode_filter_values(name_exprs: Mapping[str, str]) -> str:
    return f"explode(array_distinct(array_compact(array('{ALL}', {', '.join(name_exprs.values())}))))"


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition small but compute-heavy data, since Spark sizes tasks by bytes."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _build_rollups(fact: DataFrame) -> DataFrame:
    """Aggregate ``ADDITIVE_MEASURES`` for every subset of ``DIMENSION_GROUPS``. Flags mark each row's grain."""
    base_totals = materialize(
        fact.groupBy(*GRAIN_COLUMNS).agg(
            *[F.expr(f"{expr} AS {name}") for name, expr in ADDITIVE_MEASURES.items()]
        )
    )
    rollups = base_totals.withColumns(dict.fromkeys(DIMENSION_GROUPS, F.lit(True)))
    for group, (columns, _) in DIMENSION_GROUPS.items():
        grouping_columns = [
            name
            for name in (*GRAIN_COLUMNS, *DIMENSION_GROUPS)
            if name not in (group, *columns)
        ]
        rolled_up = materialize(
            rollups.groupBy(*grouping_columns).agg(
                *[F.sum(name).alias(name) for name in ADDITIVE_MEASURES]
            )
        )
        rollups = rollups.unionByName(
            rolled_up.withColumn(group, F.lit(False)), allowMissingColumns=True
        )
    return rollups


def _select_rollup_level(rollups: DataFrame, *groups: str) -> DataFrame:
    """Select the rollup with exactly these dimension groups, so every vehicle is counted once."""
    return rollups.where(
        " AND ".join(
            name if name in groups else f"NOT {name}" for name in DIMENSION_GROUPS
        )
    )


def _build_name_lookup(df: DataFrame, output_column: str, *entries: str) -> DataFrame:
    """Map each alias to one canonical name, given SQL entries of the form ``alias, subject, precedence``."""
    stack_expr = (
        f"stack({len(entries)}, {', '.join(entries)}) AS (said, subject, precedence)"
    )
    aliases = df.selectExpr("registrations", stack_expr).where("subject IS NOT NULL")
    aliases = aliases.withColumns({"said": _words("said"), "plain": _words("subject")})
    # Names that differ only in spacing or punctuation resolve to the most frequent variant.
    counts = aliases.groupBy("said", "precedence", "plain", "subject").agg(
        F.sum("registrations").alias("size")
    )
    candidates = counts.groupBy("said", "precedence").agg(
        F.expr(
            "if(min(plain) = max(plain), max(struct(size, subject)).subject, NULL) AS subject"
        )
    )
    return (
        candidates.groupBy("said")
        .agg(F.min_by("subject", "precedence").alias(output_column))
        .toDF(f"{output_column}_said", output_column)
    )


def _parse_questions(questions: DataFrame, default_top_k: int) -> DataFrame:
    """Parse each question into its request fields and unresolved place and vehicle names."""
    text = _words("question")
    place_last = F.regexp_replace(
        F.regexp_replace(text, f" ?{YEAR_PATTERN}", ""),
        PLACE_BEFORE_VERB_PATTERN,
        "$1$3$2",
    )
    parts = F.split(F.trim(place_last), " in ", 2)
    topic_patterns = {topic: pattern for topic, (pattern, _, _) in TOPICS.items()}
    keywords = "|".join(
        [
            *VEHICLE_TYPES.values(),
            *topic_patterns.values(),
            *RANKED_KINDS.values(),
            *RANKING_DIRECTIONS.values(),
        ]
    )
    parsed = questions.select(
        "question_id",
        "question",
        F.get(parts, 0).alias("head"),
        F.get(parts, 1).alias("place_said"),
        F.regexp_extract_all(text, F.lit(YEAR_PATTERN)).alias("years"),
        F.regexp_extract(text, TOP_K_PATTERN, 1).try_cast("int").alias("asked_for"),
    ).withColumns(
        {
            "topics": _match_patterns(topic_patterns),
            "types": _match_patterns(VEHICLE_TYPES),
            "kinds": _match_patterns(RANKED_KINDS),
            "ends": _match_patterns(RANKING_DIRECTIONS),
        }
    )
    vehicle_text = F.regexp_replace(
        "compared",
        rf"{TOP_K_PATTERN}|(?<!\S)({keywords}|{STOP_WORD_PATTERN})(?!\S)",
        "",
    )
    is_plural = r"head RLIKE '\\b(years|cities|towns|counties|states|models|makes|manufacturers|brands)\\b'"
    return (
        parsed.withColumn(
            "compared", F.explode_outer(F.split("head", " (?:vs|versus) "))
        )
        .withColumn("vehicle_said", F.nullif(_words(vehicle_text), F.lit("")))
        .selectExpr(
            *(
                "question_id",
                "question",
                "place_said",
                "vehicle_said",
                "get(years, 0) AS year",
            ),
            f"coalesce(get(types, 0), '{ALL}') AS vehicle_type",
            "coalesce(get(kinds, 0), 'none') AS kind",
            "coalesce(get(ends, 0), 'none') AS ranking",
            "coalesce(get(topics, 0), if(kind <> 'none', 'adoption', NULL)) AS topic",
            f"coalesce(asked_for, if({is_plural}, {default_top_k}, 1)) AS wanted",
            """greatest(size(years), size(types), size(kinds), size(array_remove(topics, 'adoption'))) <= 1
               AND (kind = 'none') = (ranking = 'none') AS is_clear""",
        )
    )


def _resolve_requests(
    questions: DataFrame, rollups: DataFrame, station_dim: DataFrame, default_top_k: int
) -> DataFrame:
    """Resolve each question's ``SCOPE_COLUMNS``, topic and ranking. Rejected questions get a null topic."""
    places = _build_name_lookup(
        _select_rollup_level(rollups, "by_town")
        .select(*PLACE_KEY, "registrations")
        .union(station_dim.select(*PLACE_KEY, F.lit(0))),
        "place",
        *[f"{name}, {name}, 0" for name in PLACES.values()],
        f"city, {PLACES['city']}, 1",
        f"county || ' county', {PLACES['county']}, 1",
    )
    vehicles = _build_name_lookup(
        _select_rollup_level(rollups, "by_vehicle"),
        "vehicle",
        *[f"{name}, {name}, 0" for name in VEHICLES.values()],
        f"model, {VEHICLES['model']}, 1",
    )
    years = _select_rollup_level(rollups, "by_year").where(
        F.col("model_year").between(*REPORTED_YEARS)
    )
    latest_year = years.agg(F.max("model_year").cast("string"))
    resolved = lookup_join(
        lookup_join(
            _parse_questions(_repartition_for_parallelism(questions), default_top_k),
            places,
            ["place_said"],
        ),
        vehicles,
        ["vehicle_said"],
    )
    return resolved.withColumns(
        {
            "place": F.expr(f"if(place_said IS NULL, '{ALL}', place)"),
            "vehicle": F.expr(f"if(vehicle_said IS NULL, '{ALL}', vehicle)"),
            "year": F.coalesce(
                "year",
                F.when(
                    F.expr("topic = 'growth' AND kind <> 'year'"), latest_year.scalar()
                ),
                F.lit(ALL),
            ),
        }
    ).withColumn(
        "topic",
        F.expr(
            "if(is_clear AND place IS NOT NULL AND vehicle IS NOT NULL, topic, NULL)"
        ),
    )


def _build_scopes(requests: DataFrame) -> DataFrame:
    """Collect each scope's requests into ``asked`` and add a surrogate key for cheaper grouping and sorting."""
    aggregates = F.expr("collect_set(struct(topic, ranking)) AS asked"), F.expr(
        "max(wanted) AS most"
    )
    scopes = (
        requests.where("topic IS NOT NULL").groupBy(*SCOPE_COLUMNS).agg(*aggregates)
    )
    return materialize(scopes.withColumn("scope_no", F.monotonically_increasing_id()))


def _join_scope_totals(scopes: DataFrame, rollups: DataFrame) -> DataFrame:
    """Join each scope to its rollup rows and derive the ``subject`` that each row contributes to.

    A rollup row is only expanded into the filter combinations requested at its grain. For growth requests it
    is emitted a second time, as the ``year_before`` of the next model year.
    """
    scope_grains = scopes.selectExpr(
        "*",
        *[
            f"{predicate} AS {group}"
            for group, (_, predicate) in DIMENSION_GROUPS.items()
        ],
    )
    # Grouped by boolean flags only, so there are at most 128 rows to broadcast.
    filter_combinations = scope_grains.groupBy(
        *DIMENSION_GROUPS,
        *[(F.col(column) == ALL).alias(f"any_{column}") for column in FILTER_COLUMNS],
    ).agg(F.expr("bool_or(array_contains(asked.topic, 'growth')) AS looks_back"))
    display_names = [f"{expr} AS {kind}" for kind, expr in (PLACES | VEHICLES).items()]
    expanded = (
        _repartition_for_parallelism(
            rollups.selectExpr(
                *DIMENSION_GROUPS,
                *display_names,
                "ev_type_short",
                "model_year",
                *ADDITIVE_MEASURES,
            )
        )
        .join(F.broadcast(filter_combinations), list(DIMENSION_GROUPS))
        .selectExpr("*", "explode(if(looks_back, array(0, 1), array(0))) AS years_on")
        .withColumns(
            {
                name: F.expr(f"if(years_on = 0, {name}, NULL)")
                for name in ADDITIVE_MEASURES
            }
            | {
                "year_before": F.expr("years_on * registrations"),
                "model_year": F.try_add("model_year", "years_on"),
            }
        )
        .selectExpr(
            "*",
            f"if(any_vehicle_type, '{ALL}', nullif(ev_type_short, '{ALL}')) AS vehicle_type",
            f"if(any_year, '{ALL}', string(model_year)) AS year",
        )
    )
    for column, kinds in (("vehicle", VEHICLES), ("place", PLACES)):
        names = f"array_except(array({', '.join(kinds)}), array('{ALL}', NULL))"
        expanded = expanded.selectExpr(
            "*", f"explode(if(any_{column}, array('{ALL}'), {names})) AS {column}"
        )
    subject_cases = " ".join(
        f"WHEN '{kind}' THEN {expr if kind == 'year' else kind}"
        for kind, expr in SUBJECTS.items()
    )
    matched = expanded.join(
        scope_grains.select(*DIMENSION_GROUPS, *SCOPE_COLUMNS, "scope_no"),
        [*DIMENSION_GROUPS, *FILTER_COLUMNS],
    )
    return matched.selectExpr(
        "scope_no",
        f"CASE kind {subject_cases} ELSE '' END AS subject",
        *ADDITIVE_MEASURES,
        "year_before",
    )


def _aggregate_scope_measures(
    scopes: DataFrame, rollups: DataFrame, station_dim: DataFrame
) -> DataFrame:
    """Sum the measures per scope and subject, then join the area's ``stations`` count and ``market`` total."""
    unranked = scopes.where("kind = 'none'").selectExpr("scope_no", "'' AS subject")
    totals = (
        _join_scope_totals(scopes, rollups)
        .unionByName(unranked, allowMissingColumns=True)
        .where("subject IS NOT NULL")
        .groupBy("scope_no", "subject")
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*ADDITIVE_MEASURES, "year_before")
            ]
        )
    )
    totals = lookup_join(totals, scopes, ["scope_no"], "inner").withColumns(
        {
            "area": F.when(F.col("kind").isin(*PLACES), F.col("subject")).otherwise(
                F.col("place")
            ),
            "market_year": F.expr(
                "if(kind = 'year', substring_index(subject, ' ', -1), year)"
            ),
        }
    )
    place_expr = f"{_explode_filter_values(PLACES)} AS place"
    year_expr = f"{_explode_filter_values({'year': 'string(model_year)'})} AS year"
    market_rows = (
        _select_rollup_level(rollups, "by_town", "by_year")
        .selectExpr("*", place_expr)
        .selectExpr("*", year_expr)
    )
    market_totals = market_rows.groupBy("place", "year").sum("registrations")
    station_counts = (
        station_dim.selectExpr("station_id", place_expr)
        .groupBy("place")
        .agg(F.count_distinct("station_id"))
    )
    totals = lookup_join(
        totals,
        market_totals.toDF("area", "market_year", "market"),
        ["area", "market_year"],
    )
    return lookup_join(
        totals, station_counts.toDF("area", "stations"), ["area"]
    ).fillna(0, "stations")


@materialized
def answer_questions(
    questions: DataFrame,
    fact: DataFrame,
    station_dim: DataFrame,
    default_top_k: int = 5,
) -> DataFrame:
    """Answer ``(question_id, question)`` rows from the gold tables, returning at least one row per question.

    Rankings return the requested number of rows, or ``default_top_k``. There is no minimum sample size, so
    averages and shares include their ``registrations``, and ties go to the subject with more registrations.
    Growth compares a model year, by default the latest, with the previous one. A place name that occurs in
    several states must be qualified with its state.
    """
    rollups = _build_rollups(fact)
    requests = materialize(
        _resolve_requests(questions, rollups, station_dim, default_top_k)
    )
    scopes = _build_scopes(requests)

    value_cases = " ".join(
        f"WHEN '{topic}' THEN double({expr})" for topic, (_, expr, _) in TOPICS.items()
    )
    answer_cases = " ".join(
        f"WHEN '{topic}' THEN format_string('{template}', value)"
        for topic, (*_, template) in TOPICS.items()
    )
    metrics = (
        _aggregate_scope_measures(scopes, rollups, station_dim)
        .selectExpr("*", "inline(asked)")
        .selectExpr(
            *REQUEST_COLUMNS,
            "subject",
            "registrations",
            f"CASE topic {value_cases} END AS value",
        )
        .where(
            "value IS NOT NULL AND (registrations > 0 OR kind = 'none' OR topic = 'growth')"
        )
    )
    order = [
        F.expr("if(ranking = 'lowest', value, -value)"),
        F.desc("registrations"),
        "subject",
    ]
    ranked = top_k_per_group(
        metrics, REQUEST_COLUMNS, order, scopes.agg(F.max("most")).first()[0] or 1
    )

    join_conditions = [
        F.col(f"asked.{name}") == F.col(f"ranked.{name}") for name in REQUEST_COLUMNS
    ]
    scoped = lookup_join(
        requests, scopes.select(*SCOPE_COLUMNS, "scope_no"), SCOPE_COLUMNS
    )
    joined = scoped.alias("asked").join(
        ranked.alias("ranked"), [*join_conditions, F.expr("rank_no <= wanted")], "left"
    )
    filter_label = f"array_join(array_remove(array(vehicle, vehicle_type, year, place), '{ALL}'), ', ')"
    return (
        joined.select("asked.*", "rank_no", "subject", "registrations", "value")
        .withColumns(
            {
                "rank_no": F.expr("if(kind = 'none', NULL, rank_no)"),
                "subject": F.expr(
                    f"if(kind = 'none' AND subject = '', coalesce(nullif({filter_label}, ''), 'All vehicles'), subject)"
                ),
            }
        )
        .selectExpr(
            *(
                "question_id",
                "question",
                "topic",
                "rank_no",
                "subject",
                "registrations",
                "value",
            ),
            f"""CASE WHEN topic IS NULL THEN '{NO_ANSWER}' WHEN value IS NULL THEN '{NO_DATA_ANSWER}'
                ELSE subject || ': ' || CASE topic {answer_cases} END
                     || if(topic IN ('adoption', 'stations'), '', format_string(' (%,d vehicles)', registrations))
                END AS answer""",
        )
    )
