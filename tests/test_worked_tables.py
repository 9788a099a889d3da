"""Player, match and feed table tests on small datasets with hand-computed results."""

import math

from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    COACH,
    FORWARD,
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
from touchline.jobs import upserts
from touchline.plans import feeds, fixtures, players
from touchline.streaming.players import stream_player_alerts, stream_player_archive


def test_percentiles_average_ties_and_rank_infinity_highest(run):
    player_rows = [
        player(id, total_points=points)
        for id, points in enumerate([10, 20, 20, 40, None])
    ]
    player_rows[0]["now_cost"] = 0
    result_df = run(
        players.position_percentiles,
        players=[*player_rows, player(5, element_type=FORWARD)],
    )
    assert to_sorted_tuples(
        result_df, "id", "total_points_percentile", "points_per_million_percentile"
    ) == [
        (0, 0.25, 1.0),
        (1, 0.625, 0.375),
        (2, 0.625, 0.375),
        (3, 1.0, 0.75),
        (4, None, None),
        (5, 1.0, 1.0),
    ]


def test_top_players_breaks_tenth_place_tie_by_id_and_sorts_nulls_last(run):
    player_rows = [player(id) for id in range(1, 12)] + [
        player(12, total_points=11, news="Knock")
    ]
    player_rows += [
        player(20, league_id=2, total_points=None),
        player(21, league_id=2, total_points=-3),
    ]
    actual = to_sorted_tuples(
        run(players.top_players, players=player_rows), "league_id", "place", "id"
    )
    assert actual == [
        (1, 1, 12),
        *((1, id + 1, id) for id in range(1, 10)),
        (2, 1, 21),
        (2, 2, 20),
    ]


def test_differentials_filter_only_on_empty_news_and_parsed_ownership(run):
    player_rows = [
        player(
            1,
            selected_by_percent="20.0",
            team=9,
            element_type=9,
            now_cost=None,
            form="x",
        )
    ]
    player_rows += [
        player(2, selected_by_percent="20.1"),
        player(3),
        player(4, selected_by_percent="1", news=" "),
    ]
    assert to_sorted_tuples(run(players.differentials, players=player_rows)) == [
        (1, 1, "Player 1", None, None, 20.0, None, None, 10)
    ]


def test_value_shortlist_excludes_players_dominated_by_enough_others_to_fill_position(
    run,
):
    stats = [(40, 5), (40, 5), (40, 5), (45, 5), (45, 6), (39, 1), (30, 0)]
    player_rows = [
        player(id, element_type=GOALKEEPER, now_cost=cost, total_points=points)
        for id, (cost, points) in enumerate(stats, start=1)
    ]
    assert to_sorted_tuples(
        run(players.value_shortlist, players=player_rows), "id", "beaten_by"
    ) == [(1, 0), (2, 1), (5, 0), (6, 0)]


def test_replacement_options_exclude_more_expensive_players_and_break_ties_by_price_then_id(
    run,
):
    stats = [(50, 9), (45, 9), (45, 9), (40, 1), (51, 99), (40, None)]
    player_rows = [
        player(id, now_cost=cost, total_points=points)
        for id, (cost, points) in enumerate(stats, start=1)
    ]
    player_rows += [
        player(7, news=None),
        player(8, news="Knock", now_cost=39),
        player(9, news="Knock", now_cost=None),
    ]
    result_df = run(players.replacement_options, players=player_rows)
    assert to_sorted_tuples(
        result_df, "id", "option_rank", "replacement_id", "saving"
    ) == [(7, 1, 2, 5), (7, 2, 3, 5), (7, 3, 1, 0)]


def test_club_summary_ignores_nulls_and_returns_null_share_for_zero_total(run):
    player_rows = [
        player(1, now_cost=40),
        player(2, now_cost=45, element_type=COACH, news=None),
    ]
    player_rows += [player(3, team=2, element_type=FORWARD, total_points=5)]
    player_rows += [player(4, league_id=2, team=3, now_cost=None, total_points=None)]
    assert to_sorted_tuples(
        run(players.club_summary, players=player_rows, teams=[team(1)])
    ) == [
        (1, 1, "Club 1", 2, 1, 4.25, 20, 0, 0, 10, 0, 1, 0.8),
        (1, 2, None, 1, 1, 5.0, 5, 0, 0, 0, 5, 3, 0.2),
        (2, 3, None, 1, 1, None, 0, 0, 0, 0, 0, None, None),
    ]


def test_fixture_listing_limits_to_ten_rows_before_ordering_by_kickoff(run):
    upcoming = [match(id, kickoff_time=kickoff_at(id)) for id in range(1, 5)]
    result_df = run(
        fixtures.fixture_listing,
        players=list(map(player, [3, 2, 1])),
        fixtures=upcoming,
        teams=[team(1)],
    )
    expected = zip(
        range(1, 11), [1, 1, 1, 1, 2, 2, 2, 2, 3, 3], [1, 4, 7, 9, 2, 5, 8, 10, 3, 6]
    )
    assert to_sorted_tuples(result_df, "line", "id", "kickoff_order") == list(expected)


def test_finished_fixtures_filters_on_finished_flag_regardless_of_scores(run):
    matches = [
        match(1, finished=True, event=None, kickoff_time="TBC"),
        match(2, team_h_score=1, team_a_score=0),
    ]
    result_df = run(fixtures.finished_fixtures, fixtures=matches, teams=[team(1)])
    assert to_sorted_tuples(result_df) == [
        (1, 1, None, None, 1, "Club 1", None, 2, None, None)
    ]


def test_blank_and_double_gameweeks_count_finished_matches_only_in_open_gameweeks(run):
    matches = [
        finished_match(1, 1, 2, 0, 0),
        finished_match(2, 1, 2, 0, 0, event=2),
        match(3, 9, 1, event=2),
        match(4, 3, event=None),
    ]
    player_rows = [player(1), player(2, news=" ")]
    teams = [team(1), team(2), team(3)]
    result_df = run(
        fixtures.blank_and_double_gameweeks,
        fixtures=matches,
        players=player_rows,
        teams=teams,
    )
    assert to_sorted_tuples(result_df) == [
        (1, 1, "Club 1", 2, 2, "double", 1),
        (1, 3, "Club 3", 2, 0, "blank", 0),
    ]


def test_standings_break_ties_by_goal_difference_then_goals_scored_then_id(run):
    matches = [
        finished_match(1, 4, 5, 2, 0),
        finished_match(2, 3, 6, 3, 2),
        finished_match(3, 2, 7, 1, 0),
    ]
    matches += [
        finished_match(4, 1, 8, 1, 0, kickoff_time=None),
        finished_match(5, 5, 6, 0, 0),
        match(6, 8, 1, finished=True),
    ]
    assert to_sorted_tuples(
        run(fixtures.league_standings, fixtures=matches),
        "place",
        "team",
        "points",
        "last_five",
    ) == [
        (1, 4, 3, "W"),
        (2, 3, 3, "W"),
        (3, 1, 3, ""),
        (4, 2, 3, "W"),
        (5, 6, 1, "DL"),
        (6, 5, 1, "DL"),
        (7, 7, 0, "L"),
        (8, 8, 0, ""),
    ]


def test_difficulty_calibration_aggregates_by_venue_and_overall(run):
    matches = [
        finished_match(1, 1, 2, 3, 0, team_a_difficulty=None),
        finished_match(2, 3, 4, 1, 1, team_a_difficulty=2, league_id=2),
        match(3, team_h_score=9, team_a_score=9),
    ]
    assert to_sorted_tuples(run(fixtures.difficulty_calibration, fixtures=matches)) == [
        (2, "All", 3, 2, 1 / 3, 2 / 3, 1 / 3, 5 / 3),
        (2, "Away", 1, 1, 0.0, 1.0, 0.0, 1.0),
        (2, "Home", 2, 2, 0.5, 0.5, 0.5, 2.0),
    ]


def test_ingest_lookups_lists_renamed_club_under_each_distinct_name(run):
    bodies = [
        snapshot_body([player(1)], [team(1, name=name)])
        for name in ("City", "City ", "City")
    ]
    documents = [
        document(hour, body, fetched=hour)
        for hour, body in enumerate([*bodies, bodies[0][:-1]])
    ]
    result_df = run(feeds.ingest_lookups, snapshot_docs=documents * 2).where(
        "kind = 'team'"
    )
    expected = [("City", at(0), at(2), 2), ("City ", at(1), at(1), 1)]
    assert (
        to_sorted_tuples(result_df, "name", "first_seen", "last_seen", "documents")
        == expected
    )


def test_feed_quality_report_counts_each_row_once_per_check_and_reports_lowest_id(run):
    player_rows = [
        player(1, form="", threat=" 1.5 "),
        player(2, form="4,5", threat="NaN", news="  ", now_cost=0),
    ]
    player_rows += [player(3, team=9, element_type=9, news=None)]
    matches = [
        match(1, kickoff_time=""),
        match(2, 8, 9, kickoff_time="TBC"),
        match(3, finished=True, team_h_score=1),
    ]
    teams = [
        team(1, name="City"),
        team(2, name="City"),
        team(3, name="city"),
        team(4, name=None),
        team(5, name=None),
    ]
    result_df = run(
        feeds.feed_quality_report, players=player_rows, fixtures=matches, teams=teams
    )
    assert to_sorted_tuples(result_df.drop("league_id")) == [
        ("bad_cost", 1, 2),
        ("bad_kickoff", 1, 2),
        ("bad_number", 1, 2),
        ("missing_name", 2, 4),
        ("missing_score", 1, 3),
        ("shared_name", 2, 1),
        ("unclear_news", 2, 2),
        ("unknown_position", 1, 3),
        ("unknown_side", 1, 2),
        ("unknown_team", 1, 3),
    ]


def test_player_upsert_overwrites_with_newer_null_and_stale_pull_only_updates_first_seen(
    run,
):
    pulls = [
        with_pull_timestamps(player(1, form="3"), 3),
        with_pull_timestamps(player(1, form=None), 6),
        with_pull_timestamps(player(1, form="9"), 0, 99),
    ]
    result_df = run(upserts.player_upsert, player_pulls=pulls)
    assert to_sorted_tuples(result_df, "first_seen", "fetched_at", "form") == [
        (at(0), at(6), None)
    ]


def test_fixture_upsert_keeps_postponement_when_older_pull_arrives_late(run):
    pulls = [
        with_pull_timestamps(match(1), 0),
        with_pull_timestamps(match(1, event=None, kickoff_time=None), 6),
        with_pull_timestamps(match(1), 3, 99),
    ]
    result_df = run(upserts.fixture_upsert, fixture_pulls=pulls, teams=[team(1)])
    assert to_sorted_tuples(
        result_df, "fetched_at", "gameweek", "kickoff_time", "home_team"
    ) == [(at(6), None, None, "Club 1")]


def test_player_alerts_can_emit_multiple_alerts_per_pull_and_ignore_reworded_news(run):
    states = [
        {},
        {"now_cost": 49, "news": None, "team": 2},
        {"now_cost": None, "news": "Ill", "team": 2},
        {"team": 2},
    ]
    pulls = [
        with_pull_timestamps(player(1, **state), hour)
        for hour, state in enumerate(states)
    ]
    actual = to_sorted_tuples(
        run(stream_player_alerts, player_pulls=pulls * 2), "fetched_at", "kind"
    )
    assert actual == [
        (at(1), "club_change"),
        (at(1), "flagged"),
        (at(1), "price_fall"),
        (at(3), "cleared"),
    ]


def test_pull_is_late_only_when_delay_exceeds_three_hours(run):
    pulls = [
        with_pull_timestamps(player(1), 0, 3),
        with_pull_timestamps(player(2), 0, 3.001),
        with_pull_timestamps(player(1), 23.9),
        with_pull_timestamps(player(1), 24),
    ]
    result_df = run(stream_player_archive, player_pulls=pulls * 2)
    assert to_sorted_tuples(result_df) == [
        (1, at(0).date(), 3, 2, 2, 1, at(23.9)),
        (1, at(24).date(), 1, 1, 1, 0, at(24)),
    ]
