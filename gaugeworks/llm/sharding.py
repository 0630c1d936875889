"""Partition documents into size-balanced shards, co-locating linked documents."""

import heapq
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gaugeworks.llm.rows import text_bytes, unit_hash, with_offsets
from gaugeworks.session import materialize_table, create_report_df

# Quotas are computed on aggregates, never on individual documents. These set the number of hash cells per
# shard for the initial assignment, and of move groups per target shard (at least one per source shard).
_CELLS_PER_SHARD = 256
_MOVE_GROUPS_PER_SHARD = 640


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    row_bytes: int = 16,
    slack: float = 0.01,
    passes: int = 5,
) -> DataFrame:
    """Add `size`, `shard` and `slot` to every row, with shards of nearly equal total size.

    `size` is the text's UTF-8 byte length (0 for null) plus `row_bytes`. `slot` is a contiguous 0-based
    index within the shard, in a deterministic shuffled order. `links` holds pairs of ids to co-locate;
    by default it links documents with identical texts, treating null as empty.
    Balance takes priority, so a group too large for one shard is split; see `assign_shards`.

    Every row is kept. Rows with the same id get adjacent slots in one shard; a null id falls back to a
    hash of the text. A text is never split, even if it is larger than a shard. Existing `size`, `shard` and
    `slot` columns are replaced, and other columns pass through. Empty input returns no rows.
    """
    size = F.length(text_bytes()).cast("long") + row_bytes
    digest = F.xxhash64(text_bytes())
    join_key = F.coalesce("doc_id", digest)
    doc_sizes = docs.select(
        join_key.alias("doc_id"), size.alias("size"), digest.alias("digest")
    )
    aggregations = (
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.min("digest").alias("digest"),
    )
    nodes = materialize_table(doc_sizes.groupBy("doc_id").agg(*aggregations), "sizes")
    if links is None:
        canonical_ids = nodes.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
        canonical_ids = materialize_table(canonical_ids.filter("copies > 1"), "copies")
        links = nodes.join(canonical_ids, "digest").select("doc_id", "first")
    assignments = materialize_table(
        assign_shards(nodes.drop("digest"), links, n_shards, slack, passes), "shards"
    )
    offsets = with_offsets(assignments, "shard", "rows").select(
        F.struct("doc_id", "shard", "offset").alias("slot")
    )

    # Only `shard` and `slot` are guaranteed not to collide with the caller's columns, so they hold the join keys.
    keyed_docs = docs.drop("shard", "slot").withColumns(
        {"size": size, "shard": join_key}
    )
    joined = keyed_docs.join(offsets, F.col("shard") == F.col("slot.doc_id"))
    slot = (
        F.col("slot.offset")
        + F.row_number().over(Window.partitionBy("shard").orderBy("size"))
        - 1
    )
    return joined.withColumns({"shard": F.col("slot.shard"), "slot": slot})


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    passes: int = 5,
) -> DataFrame:
    """Assign a `shard` to each node (a unique `doc_id` with a `size`) using balanced label propagation.

    Linked documents start evenly distributed. In each of up to `passes` passes, a document proposes a move
    to a shard with more of its neighbours than its current one. Moves are approved by edge-cut reduction
    per byte, as long as every shard can still end within `slack` of the mean size; opposite moves
    offset each other. Unlinked documents, which don't affect the edge cut, then even out the shard sizes.
    Links to unknown ids, self-loops and duplicate links are ignored.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    directed_edges = links.toDF("doc_id", "neighbour").filter("doc_id != neighbour")
    edges = materialize_table(
        directed_edges.union(directed_edges.select("neighbour", "doc_id")).distinct(),
        "edges",
    )
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    graph = materialize_table(nodes.join(degrees, "doc_id", "left"), "nodes")
    graph = graph.withColumn(
        "cell", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards * _CELLS_PER_SHARD))
    )
    is_linked = F.col("degree").isNotNull()
    cells = (
        graph.groupBy(is_linked.alias("linked"), "cell")
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    mean_load = sum(cell.size for cell in cells) / n_shards

    loads = np.zeros(n_shards, np.int64)
    assignments = _assign_cells_greedily(
        graph.filter(is_linked), [cell for cell in cells if cell.linked], loads
    )
    for pass_index in range(passes):
        assignments = materialize_table(assignments, "placed")
        proposals = materialize_table(
            _propose_moves(
                assignments,
                edges,
                pass_index,
                math.ceil(_MOVE_GROUPS_PER_SHARD / n_shards),
            ),
            "requests",
        )
        aggregations = F.sum("size").alias("size"), F.sum("gain").alias("gain")
        approved = _approve_moves(
            proposals.groupBy("shard", "wanted", "lot").agg(*aggregations).collect(),
            loads,
            mean_load,
            slack,
        )
        if not approved:
            break
        approved_df = create_report_df(
            nodes.sparkSession, approved, "shard int, wanted int, lot long"
        )
        moves = proposals.join(
            F.broadcast(approved_df), ["shard", "wanted", "lot"]
        ).select("doc_id", "wanted")
        assignments = (
            assignments.join(moves, "doc_id", "left")
            .withColumn("shard", F.coalesce("wanted", "shard"))
            .drop("wanted")
        )
    unlinked_assignments = _assign_cells_greedily(
        graph.filter(~is_linked), [cell for cell in cells if not cell.linked], loads
    )
    return assignments.unionByName(unlinked_assignments).drop("degree")


def _assign_cells_greedily(
    nodes: DataFrame, cells: list[Row], loads: np.ndarray
) -> DataFrame:
    """Assign each hash cell, largest first, to the least-loaded shard. Updates `loads` in place."""
    load_heap = sorted((load, shard) for shard, load in enumerate(loads.tolist()))
    assignments = []
    for cell in sorted(cells, key=lambda cell: (-cell.size, cell.cell)):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + cell.size, shard))
        loads[shard] += cell.size
        assignments.append((cell.cell, shard))
    return nodes.join(
        F.broadcast(
            create_report_df(nodes.sparkSession, assignments, "cell long, shard int")
        ),
        "cell",
    ).drop("cell")


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, pass_index: int, n_move_groups: int
) -> DataFrame:
    """Propose the target shard with the highest positive gain for each document, if any.

    A document only moves to the shard of a higher-ranked neighbour, ranked by degree and then by a per-pass
    hash. Otherwise two neighbours would swap shards indefinitely. The degree order is reversed on alternate
    passes, so that a hub whose shard is full can move to its neighbours instead.
    """
    rank = (-1) ** pass_index * F.col("degree") + unit_hash("doc_id", F.lit(pass_index))
    ranked = assignments.select("doc_id", "size", "shard", rank.alias("rank"))
    neighbours = ranked.drop("size").toDF("neighbour", "wanted", "leader")
    votes = edges.join(neighbours, "neighbour").groupBy("doc_id", "wanted")
    votes = votes.agg(F.count("*").alias("votes"), F.max("leader").alias("leader"))
    candidates = (
        votes.join(ranked, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(
                F.when(F.col("wanted") == F.col("shard"), F.col("votes")).otherwise(0)
            ).alias("at_home"),
            F.max(
                F.when(
                    F.col("leader") > F.col("rank"),
                    F.struct("votes", "leader", "wanted"),
                )
            ).alias("best"),
        )
    )
    gain = (F.col("best.votes") - F.col("at_home")).alias("gain")
    move_group = F.pmod(
        F.xxhash64(F.lit(pass_index), "doc_id"), F.lit(n_move_groups)
    ).alias("lot")
    return candidates.select(
        "doc_id", "size", "shard", "best.wanted", gain, move_group
    ).filter("gain > 0")


def _approve_moves(
    move_groups: list[Row], loads: np.ndarray, mean_load: float, slack: float
) -> list[tuple]:
    """Approve all move groups, then revoke by lowest gain per byte until the quotas hold. Updates `loads` in place.

    No shard may exceed its maximum load, and the total shortfall below the minimum load is limited to
    what the unlinked documents can fill. The initial loads are always considered feasible.
    """
    min_load = mean_load * (1 - slack)
    initial_loads = loads.copy()
    max_loads = np.maximum(initial_loads, mean_load * (1 + slack))
    allowed_shortfall = max(
        mean_load * len(loads) - initial_loads.sum(),
        np.maximum(min_load - initial_loads, 0).sum(),
    )
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for group in sorted(
        move_groups, key=lambda group: (-group.gain / group.size, group)
    ):
        incoming[group.wanted].append(group)
        outgoing[group.shard].append(group)
        loads[group.shard] -= group.size
        loads[group.wanted] += group.size

    approved = set(move_groups)
    while True:
        if (loads > max_loads).any():
            group = incoming[np.argmax(loads - max_loads)].pop()
        elif np.maximum(min_load - loads, 0).sum() > allowed_shortfall:
            group = outgoing[
                np.argmax(np.minimum(min_load, initial_loads) - loads)
            ].pop()
        else:
            return sorted(group[:3] for group in approved)
        if group in approved:
            approved.remove(group)
            loads[group.shard] += group.size
            loads[group.wanted] -= group.size
