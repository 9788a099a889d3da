"""Pack documents into training sequences of several allowed lengths, using best-fit decreasing bin packing.

Document chunks are hash-partitioned into groups of bounded size. Each group has the corpus's length
distribution, so it packs almost as tightly as the whole corpus would. Within a group, chunks are placed
longest first, into the open sequence with the least free space that fits. If none fits, a sequence of the
length with the lowest cost per token is opened. Finally, each sequence shrinks to the cheapest length that fits.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm import spans
from touchline.llm.columns import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from touchline.llm.staging import stored
from touchline.operators.skew import join_lookup, repartition_for_parallelism
from touchline.session import register_module_by_value

register_module_by_value(__name__)

# Cost by sequence length: a fixed overhead, a linear per-token term and a quadratic attention term.
DEFAULT_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_PLACEMENT_COLUMNS = ["sequence_id", "capacity", "offset"]
_COPIES_PER_ROW = 256


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    size: Column | None = None,
    group_pieces: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a packing plan with one row per chunk of each input row. Other columns of ``docs`` are ignored.

    ``costs`` maps each allowed sequence length to its cost. ``size`` is a document's token count and
    defaults to its word count. Only documents over the maximum length are split, into chunks of
    that length plus a remainder. A task packs about ``group_pieces`` chunks at a time.

    The result has ``doc_id``, ``text_hash`` and ``copy``, which distinguish duplicate rows and rows
    with shared or null ids; the chunk's first token ``start`` and its ``n_tokens``; and its
    ``sequence_id``, that sequence's ``capacity`` and the chunk's ``offset`` in it. A document with
    a null or zero size has one empty chunk, for which the last three are null. Ties are
    broken by document id, so the plan does not depend on row order.
    """
    if not costs or min(costs) < 1:
        raise ValueError("there must be a permitted length, and each must be positive")
    costs, max_length = dict(costs), max(costs)
    token_count = greatest(
        word_count(text_column) if size is None else size.cast("long"), lit(0)
    )
    doc_sizes_df = docs.select(
        *_document_key_columns(id_column, text_column), token_count.alias("size")
    )
    counts_df = stored(doc_sizes_df.groupBy(*_DOCUMENT_KEYS, "size").count())
    num_chunks = counts_df.agg(
        F.sum(col("count") * greatest(ceil(col("size") / max_length), lit(1)))
    ).first()[0]
    num_groups = max(1, math.ceil((num_chunks or 0) / group_pieces))

    chunk_starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(max_length))
    chunk_length = least(col("size") - col("start"), lit(max_length)).alias("n_tokens")
    chunks_df = _explode_copies(counts_df).withColumn("start", explode(chunk_starts))
    chunks_df = chunks_df.select(*_DOCUMENT_KEYS, "copy", "start", chunk_length)
    grouped_df = chunks_df.withColumn(
        "group", pmod(xxhash64(*chunks_df.columns), lit(num_groups))
    )
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in (*_DOCUMENT_KEYS, "copy", "start")),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(sort_keys)
        sizes = group["n_tokens"].to_numpy()
        placements = np.zeros((3, len(sizes)), np.int64)
        placements[:, sizes > 0] = best_fit_decreasing(sizes[sizes > 0].tolist(), costs)
        placements[0] = placements[0] * num_groups + group["group"][0].as_py()
        for name, values in zip(_PLACEMENT_COLUMNS, placements):
            group = group.append_column(name, pa.array(values, mask=sizes == 0))
        return group.drop_columns("group")

    schema = ", ".join(
        [
            *(" ".join(column) for column in chunks_df.dtypes),
            *(f"{name} long" for name in _PLACEMENT_COLUMNS),
        ]
    )
    return (
        repartition_for_parallelism(grouped_df, ["group"])
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def build_packed_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    group_pieces: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Plan sequences by word count with :func:`pack_documents` and populate them with text.

    Returns one row per sequence: ``sequence_id``, ``capacity``, ``n_tokens``, and the ``doc_ids``,
    ``offsets`` and ``texts`` of its chunks in order. A document's chunks concatenate to its exact text.
    Documents without words are omitted.
    """
    plan_df = pack_documents(
        docs,
        costs,
        group_pieces=group_pieces,
        id_column=id_column,
        text_column=text_column,
    )
    max_length, text = max(costs), col("text")

    def split_into_chunks(words: Column) -> Column:
        starts = sequence(lit(1), F.size(words), lit(max_length))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, max_length), "")
        )

    spaced_words = regexp_extract_all(
        text, lit(f"{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    chunks = when(octet_length(text) <= 2 * max_length, array(text)).otherwise(
        spans.bind_once(spaced_words, split_into_chunks)
    )
    texts_df = docs.select(
        *_document_key_columns(id_column, text_column), col(text_column).alias("text")
    ).where(text.rlike(WORD_PATTERN))
    chunks_df = texts_df.distinct().select(
        *_DOCUMENT_KEYS, posexplode(chunks).alias("number", "text")
    )
    chunks_df = chunks_df.select(
        *_DOCUMENT_KEYS,
        (col("number").cast("long") * max_length).alias("start"),
        "text",
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "text"))).alias(
        "pieces"
    )
    by_sequence = join_lookup(plan_df, chunks_df, [*_DOCUMENT_KEYS, "start"]).groupBy(
        "sequence_id", "capacity"
    )
    return by_sequence.agg(F.sum("n_tokens").alias("n_tokens"), sorted_chunks).select(
        "sequence_id",
        "capacity",
        "n_tokens",
        *(
            col(f"pieces.{name}").alias(f"{name}s")
            for name in ("doc_id", "offset", "text")
        ),
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin id, final bin capacity and offset. ``sizes`` must be positive and sorted descending."""
    lengths, remaining_size = sorted(costs), sum(sizes)
    open_bins: list[tuple[int, int]] = []
    bin_loads, bin_ids, offsets = [], [], []
    for size in sizes:
        if (best_idx := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_idx)
        else:
            feasible_lengths = lengths[bisect_left(lengths, size) :]
            _, free_space = min(
                (costs[length] / min(length, remaining_size), length)
                for length in feasible_lengths
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_size -= size
    capacities = [
        min(lengths[bisect_left(lengths, load) :], key=costs.get) for load in bin_loads
    ]
    return bin_ids, [capacities[bin_id] for bin_id in bin_ids], offsets


def _document_key_columns(id_column: str, text_column: str) -> list[Column]:
    return [col(id_column).alias("doc_id"), xxhash64(text_column).alias("text_hash")]


def _explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, indexed by ``copy``. Large counts are split across tasks to avoid skew."""
    last_copy = col("count") - 1
    batches_df = counts_df.withColumn(
        "first", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_ROW)))
    )
    copy_indices = sequence(
        "first", least(col("first") + _COPIES_PER_ROW - 1, last_copy)
    )
    return batches_df.repartition(*_DOCUMENT_KEYS, "first").withColumn(
        "copy", explode(copy_indices)
    )
