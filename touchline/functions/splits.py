"""Column expressions for splitting a budget across squad positions."""

import json
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit

from touchline.rules import STANDARD_RULES, SquadRules


def allowed_splits(
    rules: SquadRules = STANDARD_RULES, budget: Column | None = None
) -> Column:
    """Return all allowed budget splits as an array of arrays with one integer share per position.

    Uses ``rules.budget`` unless a per-row ``budget`` is given. The result is null if that budget
    exceeds ``rules.budget`` or is too small to split. Spark constant-folds the splits.
    """
    if budget is None:
        return from_json(lit(json.dumps(rules.splits)), "array<array<int>>")
    splits_by_budget = [
        replace(rules, budget=amount).splits
        for amount in range(rules.least_budget, rules.budget + 1)
    ]
    lookup = from_json(lit(json.dumps(splits_by_budget)), "array<array<array<int>>>")
    return get(lookup, (budget - rules.least_budget).try_cast("int"))


def share_columns(split: Column, rules: SquadRules = STANDARD_RULES) -> list[Column]:
    """Expand a split into one column per position: ``goalkeeper_share``, ``defender_share`` and so on."""
    return [
        split[index].alias(f"{position.label}_share")
        for index, position in enumerate(rules.lines)
    ]
