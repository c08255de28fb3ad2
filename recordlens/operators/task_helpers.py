"""Executor-side helpers for the few steps Spark cannot express. They run on Arrow batches."""

import heapq
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCHES_IN_MEMORY = 100


def distinct_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node ID in each node's connected component, given ``src``-``dst`` edges."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-rank node in its connected component, per chunk of edges."""
    while chunk := list(islice(batches, _MAX_BATCHES_IN_MEMORY)):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges["node"], edges["other"]])
        rank_order = np.argsort(
            np.concatenate([edges["node_rank"], edges["other_rank"]])
        )
        node_ids = np.empty(len(endpoints), dtype=np.int64)
        node_ids[rank_order], nodes = pd.factorize(endpoints[rank_order])
        root = find_component_roots(len(nodes), *np.split(node_ids, 2))
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})


def compute_visvalingam_weights(
    xs: list[float], ys: list[float], smoothing: float
) -> list[float]:
    """Compute the Visvalingam-Whyatt weight (effective area) of each point on a line.

    Interior points are removed smallest triangle first, and each gets the largest area removed so
    far. Ties go to the smallest coordinates, and endpoints have infinite weight. ``smoothing``
    (0 to 1) reduces the weight of sharp corners.
    """
    last = len(xs) - 1
    prev_index = list(range(-1, last))
    next_index = list(range(1, last + 2))

    def make_heap_entry(i: int) -> tuple[float, float, float, int]:
        x = xs[i]
        y = ys[i]
        a = prev_index[i]
        b = next_index[i]
        ax = xs[a] - x
        ay = ys[a] - y
        bx = xs[b] - x
        by = ys[b] - y
        area = abs(ax * by - bx * ay) / 2
        if smoothing and area:
            area *= 1 - smoothing * (ax * bx + ay * by) / (
                math.hypot(ax, ay) * math.hypot(bx, by)
            )
        return area, x, y, i

    active_entries = {i: make_heap_entry(i) for i in range(1, last)}
    heap = sorted(active_entries.values())
    weights, max_area = [math.inf] * (last + 1), 0.0
    while active_entries:
        min_entry = heapq.heappop(heap)
        area, _, _, i = min_entry
        if active_entries.get(i) is not min_entry:
            continue
        del active_entries[i]
        weights[i] = max_area = max(max_area, area)
        a, b = prev_index[i], next_index[i]
        next_index[a], prev_index[b] = b, a
        for neighbour in (a, b):
            if neighbour in active_entries:
                active_entries[neighbour] = make_heap_entry(neighbour)
                heapq.heappush(heap, active_entries[neighbour])
    return weights


def sketch_batches(
    batches: Iterator[pa.RecordBatch], rank_error: float
) -> Iterator[pa.RecordBatch]:
    """Build per-group sketches from batches of group columns, ``_value`` and ``_weight``."""
    while chunk := list(islice(batches, _MAX_BATCHES_IN_MEMORY)):
        table = pa.Table.from_batches(chunk)
        group_cols = table.column_names[:-2]
        valid_rows = table.filter(
            pc.and_(pc.is_finite(table["_value"]), pc.greater(table["_weight"], 0))
        )
        grouped = valid_rows.group_by(group_cols, use_threads=False).aggregate(
            [("_weight", "sum"), ("_value", "list"), ("_weight", "list")]
        )
        for batch in grouped.to_batches():
            values = batch["_value_list"]
            weights = batch["_weight_list"]
            lengths = values.value_lengths().to_numpy()
            exact_sketch_cols = {
                "n": batch["_weight_sum"],
                "error": np.zeros(len(batch), np.int64),
                "points": _to_arrow_point_lists(
                    values.flatten(), weights.flatten(), lengths
                ),
            }
            sketches = pa.record_batch(
                {name: batch[name] for name in group_cols} | exact_sketch_cols
            )
            yield from thin_sketches([sketches], rank_error)


def thin_sketches(
    batches: Iterable[pa.RecordBatch], rank_error: float
) -> Iterator[pa.RecordBatch]:
    """Sort and compress each sketch's ``points``, using half of its remaining ``error`` budget."""
    for batch in filter(len, batches):
        errors = batch["error"].to_numpy()
        error_budgets = (rank_error * batch["n"].to_numpy()).astype(np.int64) - errors
        tolerances = np.maximum(error_budgets, 0) // 2
        values, weights, added_errors = zip(
            *map(_compress_sketch, batch["points"], tolerances)
        )
        points = _to_arrow_point_lists(
            np.concatenate(values), np.concatenate(weights), map(len, values)
        )
        base_batch = batch.drop_columns(["error", "points"])
        yield base_batch.append_column(
            "error", pa.array(errors + added_errors)
        ).append_column("points", points)


def _compress_sketch(
    points: pa.ListScalar, leeway: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Quantize cumulative weights. Return the remaining values, their weights and the max error."""
    all_values, all_weights = (column.to_numpy() for column in points.values.flatten())
    order = np.argsort(all_values, kind="stable")
    is_last = np.append(all_values[order[1:]] != all_values[order[:-1]], True)
    values = all_values[order][is_last]
    cumulative = np.cumsum(all_weights[order])[is_last]
    rounded = np.minimum(
        cumulative + leeway - (cumulative + leeway) % (2 * leeway + 1), cumulative[-1]
    )
    rounded[-1] = cumulative[-1]
    weights = np.diff(rounded, prepend=0)
    return values[weights > 0], weights[weights > 0], np.abs(rounded - cumulative).max()


def _to_arrow_point_lists(
    values: Sequence, weights: Sequence, lengths: Iterable[int]
) -> pa.ListArray:
    points = pa.StructArray.from_arrays([values, weights], ["value", "weight"])
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths]), points)
