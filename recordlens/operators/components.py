"""Connected components by repeated local contraction.

Each pass merges the nodes connected within a partition into the one with the lowest hash, then
continues on the much smaller contracted graph. Each pass is expected to remove a constant fraction
of the nodes, so even a long chain needs only logarithmically many passes (Łącki, Mirrokni
and Włodarczyk, Connected Components at Scale via Local Contractions, 2018).
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.operators.joins import join_lookup, join_by_key, salted_enrich
from recordlens.operators.task_helpers import local_roots
from recordlens.sources.scratch import checkpoint

_EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component`` and component ``size``.

    A component is identified by its smallest node. Once at most ``edges_per_task`` edges remain in
    the contracted graph, a final pass processes them in a single partition.
    """
    *earlier_passes, members = _contract_edges(
        edges.toDF("node", "other").dropna(), edges_per_task
    )
    for parents in reversed(earlier_passes):
        with_ancestors = join_lookup(
            parents, members.toDF("parent", "ancestor"), "parent"
        )
        root = F.coalesce("ancestor", "parent").alias("parent")
        members = checkpoint(with_ancestors.select("node", root))

    components = members.groupBy("parent").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_enrich(members, components, "parent").select(
        "node", "component", "size"
    )


def label_components(
    nodes: DataFrame, key: str, components: DataFrame, label_col: str, size_col: str
) -> DataFrame:
    """Join ``connected_components`` output to nodes. Isolated nodes become singleton components."""
    labelled = join_lookup(nodes, components.toDF(key, label_col, size_col), key)
    return labelled.withColumns(
        {
            label_col: F.coalesce(label_col, key),
            size_col: F.coalesce(size_col, F.lit(1)),
        }
    )


def _contract_edges(edges: DataFrame, edges_per_task: int) -> Iterator[DataFrame]:
    """Yield, for each pass, every remaining ``node`` with the ``parent`` it is merged into."""
    fits_one_task = False
    for seed in count():
        roots = checkpoint(_merge_within_partitions(edges, seed, fits_one_task))
        # A node assigned different roots in different partitions connects those roots.
        link_count = F.when(F.min("root") < F.max("root"), F.count("*")).alias("ties")
        parents = checkpoint(
            roots.groupBy("node").agg(F.min("root").alias("parent"), link_count)
        )
        yield parents.select("node", "parent")

        remaining_links = parents.agg(F.sum("ties")).first()[0]
        if not remaining_links:
            return
        root_links = join_by_key(roots, parents.dropna(), "node").where(
            "root <> parent"
        )
        edges = root_links.select("root", "parent").toDF("node", "other").distinct()
        fits_one_task = remaining_links <= edges_per_task


def _merge_within_partitions(
    edges: DataFrame, seed: int, fits_one_task: bool
) -> DataFrame:
    """Return each ``node`` with its local ``root`` in every partition holding one of its edges."""
    symmetric_edges = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    # Rebalancing co-locates a node's edges, but splits high-degree nodes across several tasks.
    edges_by_node = edges.select(F.inline(symmetric_edges)).hint("rebalance", "node")
    partitioned = edges.repartition(1) if fits_one_task else edges_by_node
    ranked = partitioned.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("node", "other")
        }
    )
    node_type = dict(edges.dtypes)["node"]
    return ranked.mapInPandas(local_roots, f"node {node_type}, root {node_type}")
