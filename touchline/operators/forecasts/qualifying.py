"""Estimate each team's probability of winning its group and of qualifying by Monte Carlo simulation."""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators.core.relational import skew_aware_join
from touchline.operators.model.standings import (
    GROUP_KEY,
    STANDING_KEY,
    filter_group_matches,
    is_cancelled,
    standings_sort_order,
)
from touchline.sources.scratch import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_COLUMNS = ("points", "goal_difference", "goals_for")
_FINISH_COLUMNS = ("trial", "rank_in_group", *_RECORD_COLUMNS, "place", "times")


def qualification_probabilities(
    standings: DataFrame,
    matches: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    prior_goals: float = 5.0,
    prior_matches: float = 4.0,
    trials: int = 10_000,
    teams_per_task: int = 64,
) -> DataFrame:
    """Estimate ``p_first`` and ``p_qualify`` for each standings row, with a standard error of at most 0.005 by default.

    A team's goals in a remaining match are Poisson distributed. The mean is its goals scored plus the opponent's goals
    conceded, divided by their combined matches played, with the priors added to the numerator and denominator. A group
    with no remaining matches gets probabilities of 0 or 1 from its current ranks.

    Each pairing's random seed depends only on its group and teams. This makes reruns deterministic and lets a large
    group be partitioned into sections that all sample the same results. The top teams of each section are then merged
    and ranked per trial.
    """
    places = rules.qualifying_places
    section_counts = standings.groupBy(*GROUP_KEY).agg(
        ceil(count("*") / teams_per_task).alias("sections")
    )
    teams = materialize(
        skew_aware_join(standings, section_counts, GROUP_KEY).withColumn(
            "section", expr("rank_in_group % sections")
        )
    )
    pairings = materialize(
        _remaining_pairings(teams, matches, prior_goals, prior_matches)
    )
    teams = skew_aware_join(
        teams,
        pairings.select(*GROUP_KEY, lit(True).alias("is_open")).distinct(),
        GROUP_KEY,
    )

    section_key = [*GROUP_KEY, "section"]
    schema = teams.select(
        *GROUP_KEY, *[lit(None).cast("long").alias(name) for name in _FINISH_COLUMNS]
    ).schema
    points = np.array(
        [rules.points_for_loss, rules.points_for_draw, rules.points_for_win]
    )
    simulate = partial(_simulate_section, points=points, places=places, trials=trials)
    cogrouped = (
        teams.filter("is_open")
        .groupBy(*section_key)
        .cogroup(pairings.groupBy(*section_key))
    )
    finishes = materialize(
        cogrouped.applyInArrow(
            lambda section_teams, section_pairings: simulate(
                section_teams, section_pairings
            ),
            schema,
        )
    )

    join_key = [*GROUP_KEY, "rank_in_group"]
    top_teams = finishes.filter("trial IS NOT NULL").join(
        teams.select(*join_key, "team_name", "team_id"), join_key
    )
    trial_window = Window.partitionBy(*GROUP_KEY, "trial").orderBy(
        *standings_sort_order()
    )
    ranked = top_teams.withColumn("place", row_number().over(trial_window))
    placements = finishes.filter("trial IS NULL").unionByName(
        ranked.select(*finishes.columns)
    )
    cutoffs = {"p_first": 1, "p_qualify": places}
    probability_aggs = [
        expr(f"sum(IF(place <= {cutoff}, times, 0)) / {trials} AS {name}")
        for name, cutoff in cutoffs.items()
    ]
    probability_exprs = [
        f"coalesce({name}, double(is_open IS NULL AND rank_in_group <= {cutoff})) AS {name}"
        for name, cutoff in cutoffs.items()
    ]
    return teams.join(
        placements.groupBy(*join_key).agg(*probability_aggs), join_key, "left"
    ).selectExpr(*STANDING_KEY, "points", *probability_exprs)


def _remaining_pairings(
    teams: DataFrame, matches: DataFrame, prior_goals: float, prior_matches: float
) -> DataFrame:
    """Return each pair of teams with a match remaining and their goal means, once per section containing either."""
    team_id_columns = "home_team_id", "away_team_id"
    remaining = filter_group_matches(matches).filter(~col("played") & ~is_cancelled())
    pairings = remaining.groupBy(
        *GROUP_KEY,
        least(*team_id_columns).alias("a_id"),
        greatest(*team_id_columns).alias("b_id"),
    ).count()
    stats_struct = struct(
        "rank_in_group", "section", "matches_played", "goals_for", "goals_against"
    )
    for side in "ab":
        team_stats = teams.select(
            *GROUP_KEY, col("team_id").alias(f"{side}_id"), stats_struct.alias(side)
        )
        pairings = skew_aware_join(
            pairings, team_stats, [*GROUP_KEY, f"{side}_id"], "inner"
        )
    smoothed_match_count = expr("a.matches_played + b.matches_played") + prior_matches
    goal_totals = [
        expr(f"greatest({team}.goals_for, 0) + greatest({opponent}.goals_against, 0)")
        for team, opponent in ("ab", "ba")
    ]
    return pairings.select(
        *GROUP_KEY,
        expr("explode(array_distinct(array(a.section, b.section))) AS section"),
        expr("array(a.rank_in_group, b.rank_in_group) AS ranks"),
        array(
            *[(total + prior_goals) / smoothed_match_count for total in goal_totals]
        ).alias("means"),
        shiftrightunsigned(xxhash64(*GROUP_KEY, "a_id", "b_id"), 1).alias("seed"),
        col("count").alias("meetings"),
    )


def sample_scorelines(
    rng: np.random.Generator, means: Sequence[float], num_matches: int, trials: int
) -> Iterator[tuple[Sequence[np.ndarray], np.ndarray | int]]:
    """Sample a pairing's matches for every trial, yielding both teams' goals and the scoreline's occurrence count.

    When there are more matches than likely scorelines, multinomial counts are drawn per scoreline instead of sampling
    each match. The distribution is the same, and the cost no longer grows with the number of duplicate fixtures.
    """
    goal_limits = [math.ceil(mean + 8 * math.sqrt(mean)) + 12 for mean in means]
    if num_matches <= math.prod(goal_limits):
        for _ in range(num_matches):
            yield [rng.poisson(mean, trials) for mean in means], 1
        return
    log_ratios = (
        np.log(max(mean, 1e-300) / np.arange(1, limit))
        for mean, limit in zip(means, goal_limits)
    )
    joint_pmf = np.outer(
        *(
            np.exp(np.cumsum([-mean, *increments]))
            for mean, increments in zip(means, log_ratios)
        )
    ).ravel()
    remaining_matches = np.full(trials, num_matches)
    remaining_mass = np.cumsum(joint_pmf[::-1])[::-1]
    for score_idx in np.flatnonzero(joint_pmf):
        counts = rng.binomial(
            remaining_matches, joint_pmf[score_idx] / remaining_mass[score_idx]
        )
        remaining_matches -= counts
        yield np.unravel_index([score_idx], goal_limits), counts


def _simulate_section(
    teams: pa.Table, pairings: pa.Table, points: np.ndarray, places: int, trials: int
) -> pa.Table:
    """Simulate one section's remaining matches and return the group key plus ``_FINISH_COLUMNS``.

    If the section is the whole group, ``times`` counts how often each team finished in each qualifying place. Otherwise
    the rows are the section's top teams in each trial. Teams are identified by their current ``rank_in_group``.
    """
    teams = teams.sort_by([("team_name", "ascending"), ("team_id", "ascending")])
    ranks = teams["rank_in_group"].to_numpy()
    rank_to_idx = {rank: idx for idx, rank in enumerate(ranks.tolist())}
    team_stats = np.stack([teams[name].to_numpy() for name in _RECORD_COLUMNS])[
        :, :, None
    ].repeat(trials, axis=2)
    for pairing in pairings.select(["ranks", "means", "seed", "meetings"]).to_pylist():
        rng = np.random.default_rng(pairing["seed"])
        for goals, counts in sample_scorelines(
            rng, pairing["means"], pairing["meetings"], trials
        ):
            for rank, scored, conceded in zip(pairing["ranks"], goals, goals[::-1]):
                if rank in rank_to_idx:
                    deltas = (
                        points[np.sign(scored - conceded) + 1],
                        scored - conceded,
                        scored,
                    )
                    team_stats[:, rank_to_idx[rank]] += np.stack(deltas) * counts

    top_teams = np.lexsort(-team_stats[::-1], axis=0)[:places]
    place_idx, trial_idx = np.indices(top_teams.shape).reshape(2, -1)
    team_idx = top_teams.ravel()
    if teams["sections"][0].as_py() == 1:
        team_place_keys, counts = np.unique(
            team_idx * places + place_idx, return_counts=True
        )
        result_columns = {
            "rank_in_group": ranks[team_place_keys // places],
            "place": team_place_keys % places + 1,
            "times": counts,
        }
    else:
        result_columns = {
            "trial": trial_idx,
            "rank_in_group": ranks[team_idx],
            "times": np.ones_like(team_idx),
        }
        result_columns |= zip(_RECORD_COLUMNS, team_stats[:, team_idx, trial_idx])
    num_rows = len(result_columns["times"])
    key_columns = {name: pa.repeat(teams[name][0], num_rows) for name in GROUP_KEY}
    return pa.table(
        key_columns
        | {
            name: result_columns.get(name, pa.nulls(num_rows, pa.int64()))
            for name in _FINISH_COLUMNS
        }
    )
