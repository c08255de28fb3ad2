"""Derive a connected component and a link count for every row from similarity join results.

Rows with identical content share a ``fingerprint`` and enter the join as a single ``node`` with a
``copies`` count. Each task emits one row per linked node rather than one per pair, so the output
for a large cluster of near-duplicates is linear in its size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.operators.components import connected_components
from recordlens.operators.joins import join_lookup
from recordlens.operators.task_helpers import find_component_roots
from recordlens.sources.scratch import Store

LINK_SUMMARY_SCHEMA = "node long, root long, n_links long"


def summarise_links(
    nodes: np.ndarray, copies: np.ndarray, links: list[np.ndarray]
) -> pa.Table:
    """Return the local component root and the number of linked rows for each linked node.

    Each array in ``links`` has shape ``(2, n)`` and holds pairs of indices into ``nodes``.
    """
    src, dst = np.hstack([np.empty((2, 0), np.int64), *links])
    n_links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    linked = np.flatnonzero(n_links)
    roots = find_component_roots(len(nodes), src, dst)[linked]
    columns = [nodes[linked], nodes[roots], n_links[linked].astype(np.int64)]
    return pa.table(columns, ["node", "root", "n_links"])


def assign_components(
    rows: DataFrame, id_column: str, nodes: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the minimum id in each row's connected component.

    Args:
        rows: Rows with a ``fingerprint`` column. A row that matches no node has no links.
        nodes: The ``fingerprint``, ``node``, ``copies`` and ``least_id`` of each distinct content.
        links: Output of ``summarise_links``, with every link counted in exactly one task.
    """
    components = connected_components(links.select("node", "root")).select(
        "node", "component"
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled_nodes = store(
        nodes.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "fingerprint",
            "least_id",
            F.coalesce("component", "node").alias("component"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labels = join_lookup(labelled_nodes, component_ids, "component").select(
        "fingerprint", "n_links", "component_id"
    )
    return join_lookup(rows, labels, "fingerprint").withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": F.coalesce("component_id", id_column),
        }
    )
