"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

Each document in a source should be sampled ``target / source size`` times, which is rarely an integer.
Independent Bernoulli sampling of the fraction would miss the target by many documents. Instead, pairs of documents
exchange expected word counts until one of them is fully included or excluded. This preserves each document's
inclusion probability and the source's total, so each source misses its target by less than one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from tallyward.llm.arrays import runs, rebatch_by_key
from tallyward.llm.corpus import select_id_and_text, workspace
from tallyward.llm.words import WORD_PATTERN
from tallyward.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute each document's copy count, returning ``doc_id, source, size, source_size, target, copies``.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources by ``weights``:
    either a mapping, in which missing sources have weight 0, or a sequence that is cycled over the sources in code
    point order, nulls last. Targets are capped at ``max_copies`` times the source size, and the excess is
    redistributed. Rounding is a tree reduction: each node takes about ``fan_in`` documents and passes at most one to
    its parent, so a large source spans many tasks. The same rows and ``seed`` give the same mix in any partitioning.

    A null source is treated as a regular source. Null or empty text has size 0 and gets no copies. Each row is counted
    separately, even if its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or max_copies < 1
        or fan_in < 2
    ):
        raise ValueError(
            "need weights and a budget of at least 0, max_copies of at least 1 and fan_in of at least 2"
        )
    doc_sizes = select_id_and_text(
        documents, col("source").cast("string").alias("source")
    ).select(
        "doc_id",
        "source",
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("ticket"),
    )
    with workspace(documents.sparkSession, "mix") as scratch:
        doc_sizes = scratch.save(doc_sizes)
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            ceil(count("*") / fan_in).alias("leaves"),
        )
        targets, level_width = scratch.save_measured(
            _with_targets(totals, weights, budget, max_copies), F.max("leaves")
        )
        targets = targets.withColumnRenamed("source", "named")
        sampling_rate = when(
            col("size") > 0, col("target") / col("source_size")
        ).otherwise(0.0)
        pending = doc_sizes.join(
            targets, col("source").eqNullSafe(col("named"))
        ).select(
            *doc_sizes.columns,
            "source_size",
            "target",
            floor(sampling_rate).alias("sure_copies"),
            ((sampling_rate - floor(sampling_rate)) * col("size")).alias("mass"),
            pmod("ticket", "leaves").alias("branch"),
        )

        rounded_levels, level_width, is_root = [], level_width or 1, False
        while not is_root:
            is_root = level_width == 1
            nodes = pending.withColumn(
                "node",
                xxhash64(lit(seed), lit(len(rounded_levels)), "source", "branch"),
            )
            # Sort by descending size so the document that a node leaves unrounded tends to be small.
            nodes = nodes.repartition("node").sortWithinPartitions(
                "node", desc("size"), "ticket"
            )
            level = scratch.save(
                nodes.mapInArrow(partial(_round_nodes, is_root), nodes.schema)
            )
            is_fractional = (col("mass") > 0) & (col("mass") < col("size"))
            rounded_levels.append(level.filter(~is_fractional))
            pending = level.filter(is_fractional).withColumn(
                "branch", floor(col("branch") / fan_in)
            )
            level_width = -(-level_width // fan_in)

        copies = (col("sure_copies") + (col("mass") > 0).cast("long")).alias("copies")
        plan = reduce(DataFrame.union, rounded_levels).select(
            "doc_id", "source", "size", "source_size", "target", copies
        )
        return materialize(plan, "mix")


def _with_targets(
    totals: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling. The unpartitioned windows process only one row per source.

    Sources saturate in order of capacity per unit weight. For each source, assuming all preceding ones are saturated
    gives the words per unit weight for the rest. The maximum of these equals the rate after redistributing all excess.
    """
    sources = totals.withColumns(
        {"weight": _source_weight(weights), "room": col("source_size") * max_copies}
    )
    ascending_window = Window.orderBy(
        try_divide("room", "weight").asc_nulls_last(), "source"
    )
    global_window = Window.partitionBy()
    saturated_capacity = coalesce(
        F.sum("room").over(ascending_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    descending_window = Window.orderBy(
        try_divide("room", "weight").desc_nulls_first(), desc("source")
    )
    remaining_weight = F.sum("weight").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    words_per_weight = try_divide(
        F.sum("source_size").over(global_window) * float(budget) - saturated_capacity,
        remaining_weight,
    )
    allocation = col("weight") * coalesce(F.max("level").over(global_window), lit(0.0))
    return sources.withColumn("level", words_per_weight).select(
        *totals.columns, least("room", allocation).alias("target")
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*weight_exprs, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _round_nodes(
    is_root: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "node"):
        nodes = table["node"].to_numpy()
        sizes = table["size"].to_pylist()
        masses = table["mass"].to_pylist()
        for begin, end in pairwise(runs(nodes)):
            rng = np.random.default_rng(int(nodes[begin]) % 2**64)
            masses[begin:end] = pivot(masses[begin:end], sizes[begin:end], rng, is_root)
        mass_index = table.schema.get_field_index("mass")
        yield from table.set_column(
            mass_index, table.field(mass_index), pa.array(masses, pa.float64())
        ).to_batches()


def pivot(
    masses: Sequence[float],
    sizes: Sequence[int],
    rng: np.random.Generator,
    round_last: bool,
) -> list[float]:
    """Transfer mass between items until all but one are at 0 or full size. With ``round_last``, round that one too.

    Each item's expected mass is preserved, and only rounding the last item changes the total.
    """
    masses, pending = list(masses), None
    for item, draw in enumerate(rng.random(len(masses)).tolist()):
        if not 0 < masses[item] < sizes[item]:
            continue
        if pending is None:
            pending = item
            continue
        total = masses[pending] + masses[item]
        min_mass = max(total - sizes[item], 0)
        max_mass = min(total, sizes[pending])
        receiver, donor = (
            (pending, item)
            if draw * (max_mass - min_mass) < masses[pending] - min_mass
            else (item, pending)
        )
        masses[receiver] = min(total, sizes[receiver])
        masses[donor] = total - masses[receiver]
        pending = next(
            (index for index in (receiver, donor) if 0 < masses[index] < sizes[index]),
            None,
        )
    if round_last and pending is not None:
        masses[pending] = (
            sizes[pending] if rng.random() * sizes[pending] < masses[pending] else 0
        )
    return masses
