import math
import random

import pytest
from pyspark.sql.functions import col, lit, sin, when

from stakeline.operators.ranking import (
    rank_descending,
    filter_top_ranked,
    with_descending_totals,
)
from stakeline.session import session_settings
from tests.support import assert_same_rows, get_largest_task_share

SCHEMA = "id int, team string, score double"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def scores(edge_values):
    rng = random.Random(3)
    return [
        (
            row_id,
            rng.choice(["big", "big", "big", "small", None]),
            rng.choice([7.0, 7.0, None, rng.choice(edge_values), rng.uniform(-9, 9)]),
        )
        for row_id in range(600)
    ]


def get_higher_scores(rows, team, score):
    team_scores = [
        other for _, row_team, other in rows if row_team == team and other is not None
    ]
    return [other for other in team_scores if score is None or other > score]


@pytest.fixture(scope="module")
def ranked_rows():
    rows = scores([0.0, -0.0, math.inf, -math.inf, 1e-300, math.nextafter(7.0, 8)])
    return [(*row, 1 + len(get_higher_scores(rows, *row[1:]))) for row in rows]


def test_ranks_match_brute_force(frame, ranked_rows):
    df = frame([row[:3] for row in ranked_rows], SCHEMA)
    teams = [row[1] for row in ranked_rows]
    expected = [(*row, teams.count(row[1])) for row in ranked_rows]
    assert_same_rows(rank_descending(df, "score", ["team"]), expected)


@pytest.mark.parametrize("places", [1, 40, 600])
def test_filter_top_ranked_includes_ties(frame, ranked_rows, places):
    df = frame([row[:3] for row in ranked_rows], SCHEMA)
    expected = [row for row in ranked_rows if row[3] <= places]
    assert_same_rows(filter_top_ranked(df, "score", ["team"], places), expected)


def test_descending_totals_match_brute_force(frame):
    rows = scores([0.0, 2.5, -1.0])
    expected = [
        (
            *row,
            float(sum(get_higher_scores(rows, *row[1:]))),
            sum(get_higher_scores(rows, row[1], None)),
        )
        for row in rows
    ]
    assert_same_rows(
        with_descending_totals(frame(rows, SCHEMA), "score", ["team"]), expected
    )


@pytest.mark.parametrize("crowded", [0.0, None])
def test_global_ranking_avoids_skew_when_most_rows_tie(spark, crowded):
    score = when(col("id") % 5 < 3, lit(crowded)).otherwise(sin("id"))
    df = spark.range(0, 40_000, numPartitions=16).select(score.alias("score"))
    with session_settings(spark, NO_COALESCE_SETTINGS):
        assert get_largest_task_share(rank_descending(df, "score")) < 0.33
