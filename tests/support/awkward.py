"""Generate a small synthetic source dataset covering the edge cases found in real data.

It includes skewed leagues, clubs, names, players and duplicates; ties; nulls in nullable columns;
orphaned, negative and 64-bit ids; rows that change league; clubs that play themselves; and
timestamps that fall exactly on a boundary. All malformed text is intentional.
"""

import json
import random
from pathlib import Path

from tests.support.rows import (
    POSITIONS,
    document,
    kickoff_at,
    with_pull_timestamps,
    snapshot_body,
    write_source,
)
from touchline.schemas import NUMERIC_STRING_COLUMNS

LARGE_LONG = 2**62
HOT = 1
ORDINARY = 3
NOT_BEGUN = 4
COACHES_ONLY = 5
FOUR_CLUBS = -6
FAR = LARGE_LONG

_LEAGUE_SIZES = {
    HOT: (260, 12),
    ORDINARY: (90, 6),
    NOT_BEGUN: (50, 6),
    COACHES_ONLY: (4, 2),
    FOUR_CLUBS: (60, 4),
    FAR: (70, 7),
}
_CLUB_NAMES = [
    "Rovers",
    "Rovers",
    "rovers",
    "Rovers ",
    "St  Mary's",
    "ÉTOILE Söder",
    "Athletic",
    "Town",
    "",
    None,
]
_MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "4,5",
    "NaN",
    "1e3",
    "+1",
    ".5",
    "5.",
    "\t2",
    "2\n",
    "٣",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " 20.0 ",
    "20.1",
    "-0.0",
    "0",
    "-1.5",
    "007.50",
    "0.0000004",
    "0.0000005",
]
_MALFORMED_KICKOFFS = [
    "TBC",
    "2025-02-30T15:00:00Z",
    "2025-01-04T24:00:00Z",
    "2025-01-04t15:00:00z",
    "2025-1-4T15:00:00Z",
]
_NEWS = [""] * 12 + [None, " ", "   ", "Knock", 'Said "soon"\nand left']
_COUNT_FIELDS = (
    "goals_scored",
    "assists",
    "clean_sheets",
    "goals_conceded",
    "yellow_cards",
    "red_cards",
    "saves",
    "bonus",
    "starts",
)
# These range from before the model cutoffs to the Los Angeles DST gap on 9 March 2025.
_FETCH_HOURS = [
    -700,
    -500,
    -336,
    -168.5,
    -24,
    0,
    2,
    26,
    167.999999,
    168,
    300,
    1490.5,
    1500,
]


def write_edge_case_source(source_dir: Path, seed: int = 7) -> str:
    chance = random.Random(seed)
    teams, players, fixtures = [], [], []
    for league_index, (league_id, (player_count, club_count)) in enumerate(
        _LEAGUE_SIZES.items()
    ):
        base_id = {FAR: LARGE_LONG, FOUR_CLUBS: -1000}.get(
            league_id, league_index * 1000
        )
        club_ids = [base_id + index for index in range(club_count)]
        teams += [
            _random_team(chance, club_id) | {"league_id": league_id}
            for club_id in club_ids
        ]
        club_ids += [club_ids[0]] * 6 + [999, 1001] if league_id == HOT else []
        players += [
            _random_player(chance, base_id + index, club_ids, _MALFORMED_NUMBERS)
            | _league_overrides(league_id)
            for index in range(player_count)
        ]
        fixtures += [
            _random_match(chance, base_id + index, club_ids, _MALFORMED_KICKOFFS)
            | {"league_id": league_id}
            for index in range(9 * len(club_ids))
        ]
    return write_source(
        source_dir,
        element_types=[*POSITIONS, {"id": 6, "singular_name": "Forward"}],
        teams=teams,
        players=players,
        fixtures=fixtures,
        player_pulls=_with_skewed_duplicates(
            chance, _random_player_pulls(chance, players)
        ),
        fixture_pulls=_with_skewed_duplicates(
            chance, _random_fixture_pulls(chance, fixtures)
        ),
        snapshot_docs=_with_skewed_duplicates(
            chance, _random_documents(chance, _random_snapshot)
        ),
        fixture_docs=_with_skewed_duplicates(
            chance, _random_documents(chance, _random_fixture_list)
        ),
        squad_requests=_with_skewed_duplicates(
            chance, [_random_request(chance, request_id) for request_id in range(70)]
        ),
        **_random_entrant_tables(chance, players),
    )


def _maybe_edge_case(
    chance: random.Random, default: object, *edge_cases: object
) -> object:
    return chance.choice(edge_cases) if chance.random() < 0.12 else default


def _league_overrides(league_id: int) -> dict:
    return {"league_id": league_id} | {
        NOT_BEGUN: {"total_points": 0},
        COACHES_ONLY: {"element_type": 5},
    }.get(league_id, {})


def _random_team(chance: random.Random, team_id: int) -> dict:
    return {
        "id": team_id,
        "name": chance.choice(_CLUB_NAMES),
        "short_name": _maybe_edge_case(chance, f"C{team_id % 100}", None),
    }


def _random_player(
    chance: random.Random, player_id: int, club_ids: list[int], malformed_values: list
) -> dict:
    cost = chance.choice(
        [40, 40, 45, 45, 50, 55, 60, 75, 100, 130, chance.randint(38, 140)]
    )
    return {
        "id": player_id,
        "first_name": chance.choice(["Ada", "Ada", "ada", "Zoë", None]),
        "second_name": chance.choice(["Same", "Same", None, f"Other {player_id}"]),
        "web_name": _maybe_edge_case(chance, f"Player {player_id}", None),
        "team": chance.choice(club_ids),
        "element_type": _maybe_edge_case(
            chance, chance.choice([1, 2, 2, 3, 3, 4]), 5, 6, 99
        ),
        "news": chance.choice(_NEWS),
        "in_dreamteam": chance.choice([True, False, None]),
        "now_cost": _maybe_edge_case(chance, cost, None, 0, 0, -5, 370, 371, 5000),
        "total_points": _maybe_edge_case(
            chance, cost // 10 + 5 * chance.randint(0, 4), None, 0, -3
        ),
        "minutes": _maybe_edge_case(
            chance, chance.choice([450, 900, 1234]), None, 0, 449
        ),
        "transfers_in": _maybe_edge_case(chance, 100 * chance.randint(0, 5), None),
        **{
            name: _maybe_edge_case(chance, chance.randint(0, 4), None)
            for name in _COUNT_FIELDS
        },
        **{
            name: _maybe_edge_case(
                chance,
                str(chance.randint(0, 60) / 2),
                *_EDGE_CASE_NUMBERS,
                *malformed_values,
            )
            for name in NUMERIC_STRING_COLUMNS
        },
    }


def _random_match(
    chance: random.Random, match_id: int, club_ids: list[int], malformed_values: list
) -> dict:
    hours = int(chance.choice(_FETCH_HOURS) * 2) / 2 - chance.choice([0, 2, 2, 5])
    return {
        "id": match_id,
        "event": _maybe_edge_case(chance, chance.randint(1, 9), None),
        "finished": chance.random() < 0.45,
        "kickoff_time": _maybe_edge_case(
            chance, kickoff_at(hours), None, "", *malformed_values
        ),
        **{name: chance.choice(club_ids) for name in ("team_h", "team_a")},
        **{
            name: _maybe_edge_case(chance, chance.randint(0, 2), None)
            for name in ("team_h_score", "team_a_score")
        },
        **{
            name: _maybe_edge_case(chance, chance.randint(1, 5), None)
            for name in ("team_h_difficulty", "team_a_difficulty")
        },
    }


def _with_random_ingest_delay(chance: random.Random, row: dict, hours: float) -> dict:
    return with_pull_timestamps(
        row, hours, hours + chance.choice([0.01, 0.01, 3, 3.001, 900, 3000])
    )


def _mutate_fields(chance: random.Random, row: dict, replacements: dict) -> dict:
    return row | {
        name: value for name, value in replacements.items() if chance.random() < 0.25
    }


def _random_player_pulls(chance: random.Random, players: list[dict]) -> list[dict]:
    pulls = []
    for index, row in enumerate(players[::2]):
        for hours in (
            [step / 3 for step in range(-450, 450)]
            if index == 0
            else sorted(chance.sample(_FETCH_HOURS, 8))
        ):
            row = _mutate_fields(
                chance,
                row,
                _random_player(
                    chance, row["id"], [row["team"]] * 9 + [1], _MALFORMED_NUMBERS
                ),
            )
            pulls.append(
                _with_random_ingest_delay(
                    chance,
                    row | ({"league_id": ORDINARY} if chance.random() < 0.02 else {}),
                    hours,
                )
            )
    return pulls


def _random_fixture_pulls(chance: random.Random, fixtures: list[dict]) -> list[dict]:
    pulls = []
    for index, row in enumerate(fixtures):
        for hours in (
            range(400)
            if index == 0
            else sorted(chance.sample(_FETCH_HOURS, chance.randint(1, 3)))
        ):
            row = _mutate_fields(
                chance,
                row,
                _random_match(
                    chance,
                    row["id"],
                    [row["team_h"], row["team_a"], 1],
                    _MALFORMED_KICKOFFS,
                ),
            )
            pulls.append(
                _with_random_ingest_delay(
                    chance,
                    row | ({"league_id": 77} if chance.random() < 0.03 else {}),
                    hours,
                )
            )
    return pulls


def _with_schema_drift(chance: random.Random, record: dict) -> dict:
    return {
        name: value
        for name, value in record.items()
        if name == "id" or chance.random() < 0.97
    } | {"Form": [{}]}


def _random_snapshot(chance: random.Random, is_sound: bool) -> str:
    players = [
        _with_schema_drift(
            chance, _random_player(chance, player_id, [1, 2, 3, 4, 5], [])
        )
        for player_id in chance.sample(range(45), 40)
    ]
    players[-1] |= (
        {}
        if is_sound
        else {
            chance.choice(NUMERIC_STRING_COLUMNS): chance.choice(_MALFORMED_NUMBERS[2:])
        }
    )
    return snapshot_body(
        players,
        [
            _with_schema_drift(chance, _random_team(chance, team_id))
            for team_id in range(1, 5)
        ],
    )


def _random_fixture_list(chance: random.Random, is_sound: bool) -> str:
    matches = [
        _with_schema_drift(chance, _random_match(chance, match_id, [1, 2, 3, 4, 5], []))
        for match_id in chance.sample(range(45), 40)
    ]
    matches[-1] |= (
        {} if is_sound else {"kickoff_time": chance.choice(_MALFORMED_KICKOFFS)}
    )
    return json.dumps(matches, indent=chance.choice([None, 1]))


def _random_documents(chance: random.Random, build_body) -> list[dict]:
    valid_body = build_body(chance, True)
    malformed_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"Back soon"',
        "<html></html>",
        "{}",
        "[]",
        valid_body[:-1],
        valid_body[: len(valid_body) // 2],
    ]
    malformed_bodies += [
        valid_body + "x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        valid_body + "]",
        f'{{"data":{valid_body}}}',
        valid_body.replace('"', "'"),
    ]
    malformed_bodies += [
        '{"elements":[{"id":1}],"teams":[{"id":1}],"element_types":[]}',
        '{"elements":{"id":1},"teams":""}',
    ]
    bodies = (
        malformed_bodies
        + [build_body(chance, False) for _ in range(6)]
        + [f" {build_body(chance, True)}\n" for _ in range(30)]
    )
    chance.shuffle(bodies)
    documents = [document(0, "<html></html>", league_id=chance.choice([8, 9]))]
    for doc_id, body in enumerate(bodies, start=1):
        hours = (
            chance.choice([0, 0, 3, 12, 168, 1490.5])
            + chance.choice([-10, -5, 0, 0, 5, 10, 10.5]) / 60
        )
        league_id = chance.choice(
            [2, 2, 2, 2, 3, 3, 4, LARGE_LONG, chance.randint(10, 14)]
        )
        documents.append(
            _with_random_ingest_delay(
                chance, document(doc_id, body, league_id=league_id), hours
            )
        )
    return documents


def _random_request(chance: random.Random, request_id: int) -> dict:
    metric = chance.choice(
        ["total_points", "total_points", "form", "assists", "points_per_million"]
    )
    return {
        "request_id": request_id,
        "league_id": _maybe_edge_case(
            chance, chance.choice([HOT, *_LEAGUE_SIZES]), 404
        ),
        "metric": _maybe_edge_case(chance, metric, None, "Form", "bonus ", "minutes"),
        "pool": _maybe_edge_case(
            chance,
            chance.choice([None, "available", "differentials", "all"]),
            "",
            "All",
        ),
        "budget": _maybe_edge_case(
            chance, chance.choice([None, 93, 100, 107, 120]), 92, 121, -1, LARGE_LONG
        ),
    }


def _random_entrant_tables(
    chance: random.Random, players: list[dict]
) -> dict[str, list[dict]]:
    entrants = []
    picks = [{"entrant_id": -1, "player_id": players[0]["id"]}]
    for entrant_id in range(60):
        league_id = _maybe_edge_case(
            chance, chance.choice([HOT, HOT, *_LEAGUE_SIZES]), 404
        )
        player_ids = []
        for position, quota in enumerate([2, 5, 5, 3], start=1):
            candidate_ids = [
                row["id"]
                for row in players
                if (row["league_id"], row["element_type"]) == (league_id, position)
            ]
            player_ids += chance.sample(
                candidate_ids[: quota + 1], min(quota, len(candidate_ids))
            )
        player_ids = _maybe_edge_case(chance, player_ids, [], player_ids[1:])
        player_ids = _maybe_edge_case(
            chance,
            player_ids,
            [*player_ids, 7777],
            [*player_ids, chance.choice(players)["id"]],
        )
        entrants.append({"entrant_id": entrant_id, "league_id": league_id})
        picks += [
            {"entrant_id": entrant_id, "player_id": player_id}
            for player_id in player_ids
        ]
    return {
        "entrants": entrants,
        "entrant_picks": _with_skewed_duplicates(chance, picks),
    }


def _with_skewed_duplicates(chance: random.Random, rows: list[dict]) -> list[dict]:
    """Add duplicates, including one hot row that makes up about a third of the table."""
    rows = (
        rows
        + chance.choices(rows, k=len(rows) // 10)
        + [chance.choice(rows)] * (len(rows) // 2)
    )
    return chance.sample(rows, len(rows))
