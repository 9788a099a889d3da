"""Schema definitions for the feeds and the core tables derived from them."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from touchline.rules import PERCENTILE_METRICS

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
# Timestamps are UTC and stored without a time zone, so results are independent of the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the fields of ``schemas`` and append ``columns`` as nullable fields."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# Numeric player fields that the feed encodes as strings.
NUMERIC_STRING_COLUMNS = (
    "selected_by_percent",
    "form",
    "points_per_game",
    "value_season",
    "influence",
    "creativity",
    "threat",
    "ict_index",
)

_LEAGUE = build_schema(league_id=LONG)
_FETCH_METADATA = build_schema(
    _LEAGUE, fetched_at=TIMESTAMP_NTZ, landed_at=TIMESTAMP_NTZ
)
_PLAYER_STATS = build_schema(
    news=STRING,
    selected_by_percent=STRING,
    in_dreamteam=BOOLEAN,
    now_cost=LONG,
    form=STRING,
    points_per_game=STRING,
    minutes=LONG,
    goals_scored=LONG,
    assists=LONG,
    clean_sheets=LONG,
    goals_conceded=LONG,
    yellow_cards=LONG,
    red_cards=LONG,
    saves=LONG,
    bonus=LONG,
    transfers_in=LONG,
    starts=LONG,
    value_season=STRING,
    total_points=LONG,
    influence=STRING,
    creativity=STRING,
    threat=STRING,
    ict_index=STRING,
)

# JSON payload schemas. Undeclared fields are ignored.
ELEMENT = build_schema(
    build_schema(
        id=LONG,
        first_name=STRING,
        second_name=STRING,
        web_name=STRING,
        team=LONG,
        element_type=LONG,
    ),
    _PLAYER_STATS,
)
ELEMENT_TYPE = build_schema(id=LONG, singular_name=STRING)
TEAM = build_schema(id=LONG, name=STRING, short_name=STRING)
MATCH = build_schema(
    id=LONG,
    event=LONG,
    finished=BOOLEAN,
    kickoff_time=STRING,
    team_a=LONG,
    team_a_score=LONG,
    team_h=LONG,
    team_h_score=LONG,
    team_h_difficulty=LONG,
    team_a_difficulty=LONG,
)
SNAPSHOT_BODY = build_schema(
    elements=ArrayType(ELEMENT),
    element_types=ArrayType(ELEMENT_TYPE),
    teams=ArrayType(TEAM),
)
FIXTURE_BODY = ArrayType(MATCH)

# Schemas of the tables in a source directory.
DOCUMENT = build_schema(build_schema(doc_id=LONG), _FETCH_METADATA, body=STRING)
PULL_STAT_COLUMNS = (
    "news",
    "selected_by_percent",
    "now_cost",
    "form",
    "points_per_game",
    "minutes",
    "goals_scored",
    "assists",
    "bonus",
    "transfers_in",
    "total_points",
    "ict_index",
)
PLAYER_PULL = build_schema(
    select_fields(ELEMENT, "id"),
    _FETCH_METADATA,
    select_fields(ELEMENT, "team", "element_type", *PULL_STAT_COLUMNS),
)
SOURCE_TABLES = {
    "snapshot_docs": DOCUMENT,
    "fixture_docs": DOCUMENT,
    "element_types": ELEMENT_TYPE,
    "teams": build_schema(_LEAGUE, TEAM),
    "players": build_schema(_LEAGUE, ELEMENT),
    "fixtures": build_schema(_LEAGUE, MATCH),
    "player_pulls": PLAYER_PULL,
    "fixture_pulls": build_schema(_FETCH_METADATA, MATCH),
    "squad_requests": build_schema(
        request_id=LONG, league_id=LONG, metric=STRING, pool=STRING, budget=LONG
    ),
    "entrants": build_schema(
        entrant_id=LONG, league_id=LONG, bank=LONG, free_transfers=LONG
    ),
    "entrant_picks": build_schema(entrant_id=LONG, player_id=LONG, purchase_cost=LONG),
}

# Output table schemas.
CLEAN_PLAYER = build_schema(
    _LEAGUE,
    build_schema(
        id=LONG,
        first_name=STRING,
        second_name=STRING,
        name=STRING,
        team_name=STRING,
        team_short_name=STRING,
        position=STRING,
    ),
    build_schema(
        **{
            field.name: (
                DOUBLE if field.name in NUMERIC_STRING_COLUMNS else field.dataType
            )
            for field in _PLAYER_STATS
        }
    ),
    actual_cost=DOUBLE,
    games_completed=DOUBLE,
    points_per_90_mins=DOUBLE,
    ga_per_90_mins=DOUBLE,
    goal_contributions=LONG,
    points_per_million=DOUBLE,
    image_path=STRING,
)
RANKED_PLAYER = build_schema(
    CLEAN_PLAYER, **{f"{metric}_percentile": DOUBLE for metric in PERCENTILE_METRICS}
)
UNNAMED_FIXTURE = build_schema(
    _LEAGUE,
    match_id=LONG,
    gameweek=LONG,
    finished=BOOLEAN,
    kickoff_time=TIMESTAMP_NTZ,
    away_team_id=LONG,
    team_a_score=LONG,
    home_team_id=LONG,
    team_h_score=LONG,
    team_h_difficulty=LONG,
    team_a_difficulty=LONG,
)
FIXTURE = build_schema(UNNAMED_FIXTURE, home_team=STRING, away_team=STRING)
UPCOMING_MATCH = build_schema(
    fixture_home_away=STRING,
    opponent=STRING,
    kickoff_time=TIMESTAMP_NTZ,
    gameweek=LONG,
    fixture_difficulty_rating=LONG,
    fixture_rank=INT,
)
PLAYER_FIXTURE = build_schema(
    select_fields(CLEAN_PLAYER, "league_id", "id", "name"), UPCOMING_MATCH
)
SQUAD_MEMBER = build_schema(
    select_fields(
        CLEAN_PLAYER, "id", "first_name", "second_name", "name", "team_name", "position"
    ),
    select_fields(CLEAN_PLAYER, "selected_by_percent", "actual_cost", "total_points"),
)
METRIC_SQUAD = build_schema(
    _LEAGUE, build_schema(metric=STRING), SQUAD_MEMBER, value=DOUBLE
)
DISPLAY_SQUAD = build_schema(
    _LEAGUE,
    build_schema(metric=STRING, row_index=INT),
    SQUAD_MEMBER,
    value=DOUBLE,
    team_short_name=STRING,
    image_path=STRING,
)
STANDING = build_schema(
    _LEAGUE,
    team=LONG,
    played=LONG,
    won=LONG,
    drawn=LONG,
    lost=LONG,
    goals_for=LONG,
    goals_against=LONG,
    points=LONG,
    place=INT,
)
