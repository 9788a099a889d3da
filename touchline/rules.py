"""Game rules: squad composition, budget constraints and scoring metrics."""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

# Prices are stored in tenths of a budget unit.
TENTHS_PER_UNIT = 10
MATCH_MINUTES = 90
NEXT_MATCH_COUNT = 5
# Refresh interval for both feeds.
REFRESH_HOURS = 3
# A differential is an available player owned by at most this percentage of entrants.
MAX_DIFFERENTIAL_OWNERSHIP = 20
MAX_PER_CLUB = 3
# The feed rates fixture difficulty from 1 to 5 for each team. Missing ratings default to the midpoint.
MAX_DIFFICULTY = 5
NEUTRAL_DIFFICULTY = 3
# Per-90 rates are unreliable until a player has played the equivalent of five full matches.
MIN_REGULAR_MINUTES = 450

# Metrics used for stored squads, squad comparisons and player rankings.
SEASON_METRICS = (
    "points_per_game",
    "bonus",
    "total_points",
    "ict_index",
    "points_per_million",
)
FEATURED_METRIC = "total_points"
SQUAD_METRICS = (*SEASON_METRICS, "form")
COMPARED_METRICS = (*SQUAD_METRICS, "goals_scored", "clean_sheets")
PERCENTILE_METRICS = (
    "bonus",
    "form",
    "ict_index",
    "points_per_game",
    "points_per_million",
    "total_points",
    "goals_scored",
    "assists",
    "clean_sheets",
    "ga_per_90_mins",
)


@dataclass(frozen=True)
class Line:
    """A squad position with its player quota and minimum budget share."""

    position: str
    quota: int
    floor: int

    @property
    def label(self) -> str:
        """The lowercase position name used in column names."""
        return self.position.lower()


# Positions in display order, with their quotas and minimum budgets in whole budget units.
LINES = (
    Line("Goalkeeper", quota=2, floor=8),
    Line("Defender", quota=5, floor=25),
    Line("Midfielder", quota=5, floor=30),
    Line("Forward", quota=3, floor=20),
)

# Starting lineup size and the (min, max) number of starters per position.
STARTERS = 11
FORMATION_LIMITS = {
    "Goalkeeper": (1, 1),
    "Defender": (3, 5),
    "Midfielder": (2, 5),
    "Forward": (1, 3),
}


@dataclass(frozen=True)
class SquadRules:
    """Constraints on position quotas and on how a budget in whole units is split across positions.

    With ``rising_shares``, budget shares must be non-decreasing in ``lines`` order. With ``fill_quotas``,
    each quota must be met exactly, even by players who add no value; otherwise it is an upper bound.
    """

    lines: tuple[Line, ...] = LINES
    budget: int = 100
    rising_shares: bool = True
    fill_quotas: bool = False

    def __post_init__(self) -> None:
        if self.budget < self.least_budget:
            raise ValueError(
                f"a budget of {self.budget} cannot meet floors that need {self.least_budget}"
            )

    @property
    def least_shares(self) -> list[int]:
        """The minimum budget share for each position."""
        floors = [line.floor for line in self.lines]
        return (
            [max(floors[: index + 1]) for index in range(len(floors))]
            if self.rising_shares
            else floors
        )

    @property
    def least_budget(self) -> int:
        """The minimum total budget that allows a valid split."""
        return sum(self.least_shares)

    @property
    def greatest_shares(self) -> list[int]:
        """The maximum budget share for each position."""
        return [max(shares) for shares in zip(*self.splits)]

    @cached_property
    def splits(self) -> list[list[int]]:
        """All valid splits of the budget into one integer share per position, in ascending order."""
        min_shares = self.least_shares
        surplus = self.budget - self.least_budget
        # Stars and bars: each combination of cut points divides the surplus into one part per position.
        cut_combinations = combinations_with_replacement(
            range(surplus + 1), len(self.lines) - 1
        )
        splits = (
            [
                floor + end - start
                for floor, start, end in zip(min_shares, (0, *cuts), (*cuts, surplus))
            ]
            for cuts in cut_combinations
        )
        return [
            split
            for split in splits
            if not self.rising_shares or split == sorted(split)
        ]


STANDARD_RULES = SquadRules()
