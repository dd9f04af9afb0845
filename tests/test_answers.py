"""Test natural-language questions against manually computed answers. All questions and names are synthetic."""

from collections import defaultdict

from tests.support import (
    create_df,
    collect_sorted_rows,
    run_reference_sql,
    session_settings,
    started_stages,
    make_station_row,
    make_vehicle_rows,
)
from voltlake.plans.answers import (
    NO_ANSWER,
    NO_DATA_ANSWER,
    answer_questions,
    numbered_questions,
)
from voltlake.plans.registrations import (
    PLUG_IN_HYBRID,
    clean_registrations,
    fact_registrations,
)
from voltlake.plans.stations import clean_stations, dim_stations
from voltlake.queries.inputs import table
from voltlake.queries.reports import analyst_questions

LONG_NAME = "Old Mill By The Upper River Bend"
NO_STATIONS_ANSWER = (
    "East Brook, WA: 0.0 charging stations per 1,000 vehicles (10 vehicles)"
)
EXPECTED_ANSWERS = {
    "How many EVs are there?": ["All vehicles: 20 registrations"],
    "how many evs are in east brook??": ["East Brook, WA: 10 registrations"],
    f"How many EVs are in {LONG_NAME}, OR?": [f"{LONG_NAME}, OR: 1 registrations"],
    "How many ARC vehicles are in WA?": ["ARC, WA: 5 registrations"],
    "How many hybrids are in or?": ["PHEV, OR: 4 registrations"],
    "How many Bolt Works vehicles are in OR?": ["BOLT WORKS, OR: 0 registrations"],
    "How many chargers are in Brook, WA?": ["Brook, WA: 2 charging stations"],
    "What is the number of BEVs in WA?": ["BEV, WA: 15 registrations"],
    "What is the number of hybrids?": ["PHEV: 4 registrations"],
    "What is the number of stations in WA?": ["WA: 2 charging stations"],
    "What is the market share of Arc in WA?": [
        "ARC, WA: 33.33% of the market (5 vehicles)"
    ],
    "Arc vs. Bolt Works": [
        f"{make}: 50.00% of the market (10 vehicles)" for make in ("ARC", "BOLT WORKS")
    ],
    "What was the growth in 2021?": [
        "2021: +133.3% on the model year before (14 vehicles)"
    ],
    "What is the growth of BEVs in WA?": [
        "BEV, 2021, WA: +100.0% on the model year before (10 vehicles)"
    ],
    "Which model year has the most EVs?": ["Model year 2021: 14 registrations"],
    "Which city has the fewest EVs?": [f"{LONG_NAME}, OR: 1 registrations"],
    "Which makes are most popular in WA?": [
        "BOLT WORKS: 10 registrations",
        "ARC: 5 registrations",
    ],
    "Which city in OR has the most EVs?": ["Brook, OR: 4 registrations"],
    "Which city has the best coverage?": [
        "Brook, WA: 400.0 charging stations per 1,000 vehicles (5 vehicles)"
    ],
    "Which city has the worst charging coverage?": [NO_STATIONS_ANSWER],
    "Which 1 cities have the lowest charging coverage of EVs in WA?": [
        NO_STATIONS_ANSWER
    ],
    "Which model has the worst range?": [
        "ARC TWO: 30.0 miles of range on average (4 vehicles)"
    ],
    "What is the 2020 growth of EVs?": [NO_DATA_ANSWER],
    **dict.fromkeys(
        [
            "How many EVs are in Atlantis?",
            "How many EVs are in Brook?",
            "How many EVs are in East Brook, OR?",
            "How many EVs are in Lost East Brook, WA?",
            "How many Zed vehicles are in WA?",
            "What is the average colour of EVs in WA?",
            "Will it rain?",
            "",
            None,
        ],
        [NO_ANSWER],
    ),
}


def collect_answers(spark, rows: list[dict], questions: list) -> dict:
    fact_df = fact_registrations(
        clean_registrations(create_df(spark, "raw_registrations", rows))
    )
    dimension_df = dim_stations(
        clean_stations(
            create_df(
                spark, "station_state", [make_station_row(1), make_station_row(2)]
            )
        )
    )
    answers = defaultdict(list)
    answers_df = answer_questions(
        numbered_questions(spark, questions), fact_df, dimension_df
    )
    for question, _, answer in collect_sorted_rows(
        answers_df, "question", "rank_no", "answer"
    ):
        answers[question].append(answer)
    return answers


def test_questions_return_expected_answer_or_fallback(spark):
    rows = make_vehicle_rows(5) + make_vehicle_rows(
        10, city="East Brook", make="Bolt Works", model_year="2021"
    )
    rows += make_vehicle_rows(
        4,
        state="OR",
        model="Two",
        ev_type=PLUG_IN_HYBRID,
        model_year="2021",
        electric_range="30",
    )
    assert (
        collect_answers(
            spark,
            rows + make_vehicle_rows(1, state="OR", city=LONG_NAME),
            list(EXPECTED_ANSWERS),
        )
        == EXPECTED_ANSWERS
    )


def test_ranking_respects_requested_limit(spark):
    rows = [
        row
        for count in range(1, 13)
        for row in make_vehicle_rows(count, make=f"M{count}")
    ]
    answers = collect_answers(
        spark,
        rows,
        [
            "Top 10 makes",
            "Which 1000 makes have the highest number of EVs?",
            "Top makes",
        ],
    )
    assert answers["Top 10 makes"] == [
        f"M{count}: {count} registrations" for count in range(12, 2, -1)
    ]
    assert sorted(map(len, answers.values())) == [5, 10, 12]


def test_every_question_has_response_and_counts_match_region_mart(spark, sample_dir):
    answers_df = analyst_questions(spark, sample_dir)
    has_value_by_id = dict(
        collect_sorted_rows(answers_df.selectExpr("question_id", "value IS NOT NULL"))
    )
    assert (
        len(has_value_by_id)
        == table(spark, sample_dir, "asked_questions").count()
        < 1.5 * sum(has_value_by_id.values())
    )
    totals_by_state = defaultdict(int)
    for state, _, _, total, *_ in run_reference_sql(
        "registrations_by_region", sample_dir
    )[1]:
        totals_by_state[state] += total
    state_answers_df = answers_df.where(
        "question RLIKE '^How many EVs are in [A-Z]{2}[?]' AND value > 0"
    )
    counts = collect_sorted_rows(state_answers_df, "subject", "value")
    assert counts and all(totals_by_state[state] == value for state, value in counts)


def test_broad_questions_avoid_join_fanout_across_cities_and_models(spark):
    row_count = 6000
    fact_df = spark.range(row_count).selectExpr(
        *("'WA' AS state", "'ALDER' AS county", "'Town ' || id % 50 AS city"),
        *("'M' || id DIV 50 % 12 AS make", "'ONE' AS model", "'BEV' AS ev_type_short"),
        *(
            "2015 + id DIV 600 AS model_year",
            "200L AS electric_range",
            "true AS is_cafv_eligible",
        ),
    )
    dimension_df = dim_stations(
        clean_stations(create_df(spark, "station_state", [make_station_row(1)]))
    )
    expected = {
        "How many M3 vehicles are in WA?": "M3, WA: 500 registrations",
        "Which city has the most EVs?": "Town 0, WA: 120 registrations",
        "What was the growth in 2021?": "2021: +0.0% on the model year before (600 vehicles)",
    }
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), started_stages(spark) as stages:
        answers_df = answer_questions(
            numbered_questions(spark, list(expected)), fact_df, dimension_df
        )
    assert dict(collect_sorted_rows(answers_df, "question", "answer")) == expected
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * row_count
