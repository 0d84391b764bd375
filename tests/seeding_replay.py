"""Pure-Python reference implementation of knockout seeding and honours, computed one tournament at a time."""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import combinations

EMPTY_SLOT = "~"
BEST_PLACE_BY_ROUND = {"FINAL": 1, "THIRD PLACE": 3, "MATCH FOR THIRD PLACE": 3}


def replay_seeding(matches: list[dict], team_names: dict) -> Iterator[tuple]:
    slots = defaultdict(list)
    groups_by_key = defaultdict(lambda: defaultdict(list))
    for match in sorted(matches, key=lambda match: match["match_id"]):
        if match["origin"] == "log":
            for side in ("home", "away"):
                slots[match["tournament_id"]].append(
                    (match["match_id"], side, match[f"{side}_team_id"] or "")
                )
        if None not in (
            match["group_label"],
            match["home_team_id"],
            match["away_team_id"],
        ):
            groups_by_key[match["tournament_id"], match["origin"]][
                match["group_label"]
            ].append(match)
    for key, groups in groups_by_key.items():
        yield from (
            (*key, *assignment)
            for assignment in _assign_slots(slots[key[0]], groups, team_names)
        )


def _assign_slots(
    slots: list[tuple], groups: dict, team_names: dict
) -> Iterator[tuple]:
    standings = {
        label: table
        for label, games in groups.items()
        if (table := _table(games, team_names))
    }
    for slot in slots:
        if re.fullmatch("[1-9][A-Z]", slot[2]):
            rank, label = int(slot[2][0]), slot[2][1]
            if len(standings.get(label, ())) >= rank and _is_group_complete(
                groups[label]
            ):
                yield *slot, label, standings[label][rank - 1][-1]
    if all(map(_is_group_complete, groups.values())):
        open_places = 2 ** (2 * len(standings) - 1).bit_length() - 2 * len(standings)
        best_thirds = sorted(
            (table[2], label) for label, table in standings.items() if len(table) > 2
        )[:open_places]
        unassigned_groups = frozenset(
            label
            for _, label in best_thirds
            if f"3{label}" not in {slot[2] for slot in slots}
        )
        shared_slots = [
            slot for slot in slots if re.fullmatch("3[A-Z](/[A-Z])+", slot[2])
        ]
        for slot, label in zip(
            shared_slots,
            _best_slot_assignment(
                tuple(slot[2][1:] for slot in shared_slots), unassigned_groups
            ),
        ):
            if label != EMPTY_SLOT:
                yield *slot, label, standings[label][2][-1]


@cache
def _best_slot_assignment(slots: tuple[str, ...], free: frozenset) -> tuple[str, ...]:
    if not slots:
        return ()
    candidates = [*free.intersection(slots[0].split("/")), EMPTY_SLOT]
    assignments = (
        (label, *_best_slot_assignment(slots[1:], free - {label}))
        for label in candidates
    )
    return min(
        assignments, key=lambda assignment: (assignment.count(EMPTY_SLOT), assignment)
    )


def _is_group_complete(games: list[dict]) -> bool:
    pairs = {frozenset((game["home_team_id"], game["away_team_id"])) for game in games}
    has_all_pairs = all(
        frozenset(pair) in pairs for pair in combinations(frozenset().union(*pairs), 2)
    )
    return has_all_pairs and all(game["state"] != "pending" for game in games)


def _table(games: list[dict], team_names: dict) -> list[tuple]:
    """Return group standings, best first, as sort keys ending in the team ID. Empty if no match has been played."""
    results_by_team = {
        game[side]: [] for game in games for side in ("home_team_id", "away_team_id")
    }
    for game in games:
        if game["state"] == "played":
            results_by_team[game["home_team_id"]].append(
                (game["home_score"], game["away_score"])
            )
            results_by_team[game["away_team_id"]].append(
                (game["away_score"], game["home_score"])
            )
    standings = []
    for team_id, results in results_by_team.items():
        points = sum(
            3 * (scored > conceded) + (scored == conceded)
            for scored, conceded in results
        )
        goals_for, goals_against = (
            sum(result[side] for result in results) for side in (0, 1)
        )
        name = team_names.get(team_id, team_id)
        standings.append(
            (
                -points,
                goals_against - goals_for,
                -goals_for,
                name is None,
                name or "",
                team_id,
            )
        )
    return sorted(standings) if any(results_by_team.values()) else []


def replay_honours(matches: list[dict], team_names: dict) -> Iterator[tuple]:
    """Yield the top four places of log-only tournaments, resolved recursively from the final and third-place match."""
    seeded_teams = {
        (match_id, side): team_id
        for _, _, match_id, side, _, _, team_id in replay_seeding(matches, team_names)
    }
    matches_by_number = defaultdict(list)
    matches_by_place = defaultdict(list)
    for match in matches:
        matches_by_number[match["tournament_id"], str(match["match_no"])].append(match)
        stage = (match["stage"] or "").strip().upper().replace("_", " ")
        matches_by_place[match["tournament_id"], BEST_PLACE_BY_ROUND.get(stage)].append(
            match
        )

    def resolve_team(match: dict, side: str, path: tuple) -> str | None:
        team_ref = match[f"{side}_team_id"] or ""
        if re.fullmatch(r"[WL]\d+", team_ref):
            feeder_matches = matches_by_number[match["tournament_id"], team_ref[1:]]
            is_resolvable = len(feeder_matches) == 1 and feeder_matches[0] not in path
            return (
                resolve_outcome(feeder_matches[0], path)["WL".index(team_ref[0])]
                if is_resolvable
                else None
            )
        is_slot = re.fullmatch(r"\d[A-Z](/[A-Z])*|[WL]\d+|", team_ref.strip().upper())
        return seeded_teams.get((match["match_id"], side)) if is_slot else team_ref

    def resolve_outcome(match: dict, path: tuple = ()) -> tuple:
        teams = tuple(
            resolve_team(match, side, (*path, match)) for side in ("home", "away")
        )
        if match["state"] == "played":
            for home, away in (
                (match[f"home_{kind}"], match[f"away_{kind}"])
                for kind in ("score", "penalties")
            ):
                if None not in (home, away) and home != away:
                    return teams if home > away else teams[::-1]
            if match["winner_team_id"] and match["winner_team_id"] in teams:
                return teams if match["winner_team_id"] == teams[0] else teams[::-1]
        return None, None

    for (tournament_id, place), (match, *other_matches) in matches_by_place.items():
        if place and not other_matches and all(ranked_teams := resolve_outcome(match)):
            yield from (
                (tournament_id, *entry, match["match_id"])
                for entry in enumerate(ranked_teams, place)
            )
