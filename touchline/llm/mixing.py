"""Mixing sources to target weights, by repeating and thinning their documents. Only built-in functions run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from touchline.llm.columns import temp_column_name, with_lookup, word_count
from touchline.llm.staging import scratch
from touchline.operators.ordered import (
    WindowMeasure,
    group_sum,
    build_ordered_groups,
    count_before,
    sum_before,
)
from touchline.operators.skew import broadcast_if_small

_MAX_BROADCAST_SOURCES = 100_000
_RANDOM_BITS = 53


@dataclass(frozen=True)
class MixtureConfig:
    """What a mix should hold.

    ``weights`` is either a weight per source name, with 0 for sources that it lacks, or a pattern
    that repeats over the sources in the order of their code points, the null source last. The mix
    has ``scale`` times the words of the corpus, and takes no source over ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    scale: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )

    def weight(self, source: Column, place: Column) -> Column:
        """The weight of a source, given its name and its place among the sources from 0."""
        if isinstance(self.weights, Mapping):
            named = (
                when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return coalesce(*named, lit(0.0))
        return get(
            lit([float(weight) for weight in self.weights]),
            (place % len(self.weights)).cast("int"),
        )


def with_copy_counts(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    Sources share the words of the mix by weight. One that would exceed ``max_epochs`` stops there,
    and the others share what it leaves. With the rate ``target / source_size``, a document is taken
    ``floor(rate)`` times, and once more with the fraction as its chance. The draw is a hash of the
    seed, id and text, so reruns agree, and so do repeated rows, each of which counts.

    A null source is a source of its own, and a null text has no words. A source without any words
    has the target 0, and none of its documents is taken.
    """
    with scratch(docs.sparkSession) as store:
        sized = docs.select(
            col(source_column).alias("source"), word_count(text_column).alias("size")
        )
        sizes = store(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
        targets = _with_targets(sizes, mixture).select(
            array("source").alias("key"), "source_size", "target"
        )
        targets = broadcast_if_small(targets, _MAX_BROADCAST_SOURCES)

    # Both are taken from the text before the join, so that it is shuffled only if the caller wants it.
    size = temp_column_name()
    draw = temp_column_name()
    lot = xxhash64(lit(mixture.seed), id_column, text_column)
    drawn = docs.withColumns(
        {
            size: word_count(text_column),
            draw: shiftrightunsigned(lot, 64 - _RANDOM_BITS) / 2**_RANDOM_BITS,
        }
    )

    def outcome(source: Column) -> dict[str, Column]:
        rate = coalesce(try_divide(source["target"], source["source_size"]), lit(0.0))
        copies = floor(rate) + (col(draw) < rate - floor(rate)).cast("long")
        return {
            "size": col(size),
            "source_size": source["source_size"],
            "target": source["target"],
            "copies": copies,
        }

    return with_lookup(drawn, array(source_column), targets, outcome).drop(size, draw)


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: every row, unchanged, as often as :func:`with_copy_counts` says."""
    packed = docs.select(struct("*").alias("row"))
    counted = with_copy_counts(
        packed,
        mixture,
        id_column=f"row.{id_column}",
        text_column=f"row.{text_column}",
        source_column=f"row.{source_column}",
    )
    return counted.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _with_targets(sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each source's ``target``.

    Sources reach their limits in the order of their size per weight. Supposing that all before some
    source are at theirs gives the words per weight for the rest. A wrong supposition gives too
    few, so the greatest of these levels is the true one.
    """
    by_name = [isnull("source"), col("source")]
    placed = _with_running_sums(
        sizes, by_name, place=count_before(), total=group_sum("source_size")
    )
    weighted = placed.withColumns(
        {
            "weight": mixture.weight(col("source"), col("place")),
            "limit": col("source_size") * mixture.max_epochs,
        }
    )
    filling = _with_running_sums(
        weighted.where(col("weight") > 0),
        [col("source_size") / col("weight"), col("place")],
        full=sum_before("limit"),
        full_weight=sum_before("weight"),
        all_weight=group_sum("weight"),
    )
    levels = try_divide(
        col("total") * mixture.scale - col("full"),
        col("all_weight") - col("full_weight"),
    )
    level = filling.agg(F.max(levels)).first()[0] or 0.0
    return weighted.withColumn("target", least("limit", col("weight") * level))


def _with_running_sums(
    sources: DataFrame, order: list[Column], **measures: WindowMeasure
) -> DataFrame:
    """Running sums over all sources, which are spread over several tasks if there are very many."""
    return (
        build_ordered_groups(sources.withColumn("all", lit(0)), ["all"], order)
        .add(**measures)
        .rows
    )
