"""Report tests on small datasets with hand-computed results, covering ties, nulls and boundary values."""

import json
from datetime import date

from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    COACH,
    SQUAD_POSITIONS,
    GOALKEEPER,
    at,
    document,
    kickoff_at,
    match,
    player,
    with_pull_timestamps,
    finished_match,
    snapshot_body,
    team,
)
from touchline.jobs.upserts import price_history
from touchline.plans import budgets, entrants, feeds, fixtures, squads
from touchline.streaming.players import stream_market_windows


def test_requested_squads_returns_first_validation_error_or_squad_from_pool(run):
    cases = {
        (1, None, "none", 0): ("bad_metric", None, None, None),
        (1, "Total_points", None, None): ("bad_metric", None, None, None),
        (9, "form", "All", 92): ("bad_pool", None, None, None),
        (9, "form", "all", 92): ("bad_budget", None, None, None),
        (1, "form", "all", 121): ("bad_budget", None, None, None),
        (9, "form", "all", 93): ("unknown_league", None, None, None),
        (1, "form", "all", 120): ("ok", [], 0.0, 0.0),
        (1, "total_points", None, None): ("ok", [1, 2], 10.0, 17.0),
        (1, "total_points", "differentials", 93): ("ok", [1], 5.0, 10.0),
        (1, "total_points", "all", 100): ("ok", [1, 2, 3], 15.0, 27.0),
    }
    requests = [
        dict(
            zip(
                ["request_id", "league_id", "metric", "pool", "budget"],
                (request_id, *arguments),
            )
        )
        for request_id, arguments in enumerate(cases)
    ]
    players = [
        player(1, selected_by_percent=" 20.0 "),
        player(2, selected_by_percent="20.1", total_points=7),
        player(3, selected_by_percent="1", news=None),
    ]
    result_df = run(
        budgets.requested_squads, players=players, squad_requests=requests * 2
    )
    assert [row[2:] for row in to_sorted_tuples(result_df)] == list(cases.values())


def test_refresh_gaps_lie_between_covered_slots_and_count_distinct_invalid_documents(
    run,
):
    valid = snapshot_body([player(1)])
    body_by_hour = {
        -9: "",
        2.99: valid,
        2.995: "",
        3: "",
        8.99: None,
        9: valid,
        12: valid,
        18: valid,
        30: "",
    }
    documents = [
        document(doc_id, body, fetched=hour)
        for doc_id, (hour, body) in enumerate(body_by_hour.items())
    ]
    gaps_df = run(feeds.refresh_gaps, snapshot_docs=documents * 2)
    assert to_sorted_tuples(gaps_df) == [
        (1, at(3), at(9), 2, 2),
        (1, at(15), at(18), 1, 0),
    ]


def test_snapshot_changes_skips_invalid_snapshots_and_distinguishes_null_from_empty(
    run,
):
    before = [player(1), player(2, now_cost=None), player(3), player(4)]
    after = [
        player(5),
        player(3, minutes=1),
        player(2, now_cost=None),
        player(1, news=None, total_points=11),
    ]
    documents = [
        document(3, snapshot_body(after)),
        document(2, "{"),
        document(1, snapshot_body(before)),
    ]
    assert to_sorted_tuples(
        run(feeds.snapshot_changes, snapshot_docs=documents * 2)
    ) == [
        (1, 3, 1, 1, "changed", ["news", "total_points"]),
        (1, 3, 1, 4, "removed", []),
        (1, 3, 1, 5, "added", []),
    ]


def test_attach_identity_uses_exact_null_safe_name_match_within_league(run):
    shared_name = {"first_name": "Ada", "second_name": "Lee"}
    null_name = {"first_name": None, "second_name": None}
    players = [
        player(1, **shared_name),
        player(2, news="Knock", element_type=COACH, team=9, **shared_name),
        player(3, news="Knock", first_name="ada", second_name="Lee"),
        player(4, news="Knock", league_id=2, **shared_name),
        player(5, **null_name),
        player(6, **null_name),
    ]
    result_df = run(
        squads.attach_identity, players=players, teams=[team(1, name="Étoile  FC")]
    )
    badge_path = "/étoile__fc.svg"
    assert to_sorted_tuples(
        result_df, "squad_player_id", "id", "image_path", "matches"
    ) == [
        (1, 1, badge_path, 2),
        (1, 2, None, 2),
        *(
            (squad_player_id, matched_id, badge_path, 2)
            for squad_player_id in (5, 6)
            for matched_id in (5, 6)
        ),
    ]


def test_starting_eleven_requires_one_goalkeeper_three_defenders_and_a_forward_regardless_of_form(
    run,
):
    forms = "9 8 1 1 1 1 n/a 5 5 5 5 10 2 3 0".split()
    players = [
        player(id, element_type=position, form=form)
        for id, (position, form) in enumerate(zip(SQUAD_POSITIONS, forms), start=1)
    ]
    roles = to_sorted_tuples(
        run(squads.starting_eleven, players=players).where("role <> 'starter'"),
        "role",
        "id",
    )
    assert roles == [
        ("bench", 2),
        ("bench", 6),
        ("bench", 7),
        ("bench", 15),
        ("captain", 12),
    ]


def test_fixture_outlook_uses_next_five_fixtures_and_ranks_clubs_by_non_null_difficulty(
    run,
):
    difficulties = {"team_h_difficulty": 2, "team_a_difficulty": 2}
    kickoff_hours = {1: 0, 2: 1.5, 4: 48, 5: 72}
    upcoming = [
        match(id, 1, 2, kickoff_time=kickoff_at(hour), **difficulties)
        for id, hour in kickoff_hours.items()
    ]
    upcoming += [
        match(
            3,
            3,
            1,
            kickoff_time=kickoff_at(48),
            team_h_difficulty=None,
            team_a_difficulty=None,
        )
    ]
    upcoming += [
        match(6, 1, 4, kickoff_time=kickoff_at(96)),
        match(7, 5, 6, kickoff_time="TBC"),
        finished_match(8, 5, 6, 0, 0),
    ]
    assert to_sorted_tuples(
        run(fixtures.fixture_outlook, fixtures=upcoming, teams=[team(1)])
    ) == [
        (1, 1, "Club 1", 5, 4, [2, 2, 3, 2, 2], 2.0, 0.0, 1),
        (1, 2, None, 4, 0, [1, 1, 1, 1], 2.0, 1.5, 1),
        (1, 3, None, 1, 1, [1], None, None, None),
        (1, 4, None, 1, 0, [1], 4.0, None, 3),
    ]


def test_next_fixtures_joins_on_exact_club_name_and_excludes_null_names(run):
    teams = [
        team(1, name="City"),
        team(2, name="City"),
        team(3, name="city"),
        team(4, name=None),
    ]
    upcoming = [
        match(2, 1, 2),
        match(1, 4, 2),
        match(3, 3, 4),
        match(4, 1, 3, kickoff_time="2025-02-30T15:00:00Z"),
    ]
    result_df = run(
        fixtures.next_fixtures_sql,
        players=[player(1), player(2, team=4)],
        teams=teams,
        fixtures=upcoming,
    )
    assert to_sorted_tuples(
        result_df,
        "id",
        "fixture_rank",
        "fixture_home_away",
        "opponent",
        "fixture_difficulty_rating",
    ) == [
        (1, 1, "Away", None, 4),
        (1, 2, "Home", "City", 2),
        (1, 3, "Away", "City", 4),
    ]


def test_price_history_splits_period_on_late_arriving_price_and_ignores_nulls(run):
    prices = [(50, 0, 0), (None, 3, 3), (50, 6, 6), (52, 9, 500), (50, 12, 12)]
    pulls = [
        with_pull_timestamps(player(1, now_cost=cost), fetched, landed)
        for cost, fetched, landed in prices
    ]
    assert to_sorted_tuples(run(price_history, player_pulls=[*pulls, pulls[0]])) == [
        (1, 1, 1, 50, at(0), at(9), None, 2),
        (1, 1, 2, 52, at(9), at(12), 2, 1),
        (1, 1, 3, 50, at(12), None, -2, 1),
    ]


def test_market_window_is_start_inclusive_and_end_exclusive(run):
    pulls = [
        with_pull_timestamps(player(1, now_cost=40, total_points=3), 0),
        with_pull_timestamps(
            player(1, now_cost=60, total_points=None, news=" "), 167.9
        ),
        with_pull_timestamps(
            player(1, now_cost=None, total_points=None, news=None), 168, landed=5000
        ),
        with_pull_timestamps(player(2, element_type=99), 0),
    ]
    windows_df = run(stream_market_windows, player_pulls=pulls * 2).drop(
        "league_id", "position"
    )
    assert to_sorted_tuples(windows_df) == [
        *((at(24 * day), 1, 0, 4.0, 3) for day in range(-6, 0)),
        (at(0), 2, 1, 5.0, 3),
        *((at(24 * day), 2, 2, 6.0, None) for day in range(1, 7)),
        (at(168), 1, 1, None, None),
    ]


def test_entrant_review_returns_first_validation_error_or_rank_with_ties(run):
    players = [
        player(id, element_type=position)
        for id, position in enumerate(SQUAD_POSITIONS, start=1)
    ]
    players += [
        player(16, element_type=GOALKEEPER, total_points=30, news=None),
        player(17, element_type=GOALKEEPER, total_points=None, now_cost=None),
        player(18, element_type=GOALKEEPER, league_id=2),
        player(19, element_type=COACH),
    ]
    base_ids = list(range(2, 16))
    picks_by_entrant = {
        1: [],
        2: [18],
        3: [1, *base_ids, 19],
        4: [16, *base_ids],
        5: [1, 1, *base_ids],
        6: [1, *base_ids],
        7: [17, *base_ids],
    }
    picks = [
        {"entrant_id": entrant, "player_id": id}
        for entrant, ids in (picks_by_entrant | {99: [1]}).items()
        for id in ids
    ]
    entrant_rows = [
        {"entrant_id": entrant, "league_id": 1} for entrant in picks_by_entrant
    ]
    review_df = run(
        entrants.entrant_review,
        players=players,
        entrants=entrant_rows,
        entrant_picks=picks,
    )
    assert to_sorted_tuples(review_df.drop("league_id")) == [
        (1, "no_squad", *[None] * 6),
        (2, "unknown_player", *[None] * 6),
        (3, "wrong_shape", *[None] * 6),
        (4, "ok", 170, 75.0, 1, 1, -20, [1]),
        (5, "ok", 150, 75.0, 0, 2, 0, []),
        (6, "ok", 150, 75.0, 0, 2, 0, []),
        (7, "ok", 140, 70.0, 0, 4, 10, [1]),
    ]
