"""Distributed node ID assignment for a trie that is too large for one machine.

In sorted order, a key shares a prefix with the previous key, and all its remaining nodes are new.
Each task therefore assigns IDs within one sorted range partition. Only the first key of a partition
can contain nodes that an earlier partition has also numbered, and the boundary keys identify them.
The cost is linear in the total key length, since prefixes are never materialised.
"""

from collections.abc import Iterator
from itertools import chain, islice, pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.operators.sizes import get_shuffle_partitions
from recordlens.sources.scratch import Store

_PATH_SCHEMA = (
    "key string, range int, base long, node long, path array<long>, is_end boolean"
)
_NODES_PER_RANGE = 2**40
_KEY_BATCH_SIZE = 10_000


def build_trie_paths(keys: DataFrame, store: Store) -> DataFrame:
    """Assign trie node IDs to the prefixes of the distinct, non-empty strings in column ``key``.

    Returns:
        Each ``key`` with its terminal ``node`` and a ``path`` holding the node IDs of its prefixes,
        starting at length one. Two prefixes share an ID if and only if they are equal, and IDs
        increase in code point order. A path may be truncated where no other key shares it.
    """
    partitioned = keys.select("key").repartitionByRange(
        get_shuffle_partitions(keys), "key"
    )
    sorted_keys = partitioned.sortWithinPartitions("key").withColumn(
        "range", F.spark_partition_id()
    )
    paths = store(sorted_keys.mapInArrow(_build_path_batches, _PATH_SCHEMA))
    # Safe to broadcast: the inherited nodes table has one row per range partition.
    joined = paths.join(F.broadcast(_find_inherited_nodes(paths)), "range")
    path = F.transform(
        "path",
        lambda node, depth: F.coalesce(
            F.when(node == F.col("base") + depth, F.get("inherited", depth)), node
        ),
    )
    return joined.select("key", "node", path.alias("path"))


def _build_path_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    path_rows = _number_nodes(rows)
    types = (
        pa.string(),
        pa.int32(),
        pa.int64(),
        pa.int64(),
        pa.list_(pa.int64()),
        pa.bool_(),
    )
    names = [field.split()[0] for field in _PATH_SCHEMA.split(",")]
    while chunk := list(islice(path_rows, _KEY_BATCH_SIZE)):
        yield pa.record_batch(list(map(pa.array, zip(*chunk), types)), names)


def _number_nodes(rows: Iterator[tuple[str, int]]) -> Iterator[tuple]:
    """Yield ``_PATH_SCHEMA`` rows for one range partition, with node IDs starting at ``base``."""
    # LCP is the length of the longest common prefix with the previous or next key.
    path, node_count, prev_lcp = [], 0, 0
    for (key, range_id), (next_key, _) in pairwise(chain(rows, [("", None)])):
        base = range_id * _NODES_PER_RANGE
        is_boundary = not (path and next_key)
        path[prev_lcp:] = range(
            base + node_count, base + node_count + len(key) - prev_lcp
        )
        node_count += len(key) - prev_lcp
        next_lcp = len(commonprefix([key, next_key]))
        yield key, range_id, base, path[-1], path[
            : None if is_boundary else max(prev_lcp, next_lcp)
        ], is_boundary
        prev_lcp = next_lcp


def _find_inherited_nodes(paths: DataFrame) -> DataFrame:
    """Return, per ``range``, the node IDs its first key has ``inherited`` from earlier ranges."""
    boundary_rows = (
        paths.filter("is_end").select("node", "range", "base", "key", "path").collect()
    )
    inherited, prev_key, prev_path = {}, "", []
    for _, range_id, base, key, path in sorted(boundary_rows):
        shared_nodes = inherited.setdefault(
            range_id, prev_path[: len(commonprefix([prev_key, key]))]
        )
        id_mapping = dict(enumerate(shared_nodes, base))
        prev_key = key
        prev_path = [id_mapping.get(node, node) for node in path]
    table = pa.table({"range": list(inherited), "inherited": list(inherited.values())})
    return paths.sparkSession.createDataFrame(table, "range int, inherited array<long>")
