"""Near-duplicate embedding detection using an IVF-PQ index for candidates and exact cosine similarity to verify them.

Identical vectors are first deduplicated into a single node. Each node is stored in one inverted list and probes the
lists whose boundary is close to it. Each list is compared with its queries in tiles of bounded size. A tile returns
link counts and a spanning forest instead of pairs, so its output is linear in its input even if all vectors match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from txnrisk.llm.arrays import flatten_list_array, lengths_to_offsets, to_list_array
from txnrisk.llm.components import connected_components, local_connected_components
from txnrisk.llm.frames import MaterializedTable, ddl_to_arrow_schema, fingerprint
from txnrisk.llm.tiles import TILE_COLUMNS, assign_tiles
from txnrisk.llm.vector_index import IvfPqIndex, cosine_to_distance, normalize_vectors
from txnrisk.storage import materialize

_KEY_FIELD = "key struct<high: long, low: long>"
_NODES_SCHEMA = (
    f"{_KEY_FIELD}, scope long, node long, copies long, vector array<double>"
)
_INDEXED_SCHEMA = (
    f"{_NODES_SCHEMA}, home long, code binary, error double, probes array<long>"
)
_ENCODE_BATCH_SIZE = 1_024
# Allows for rounding error in distances computed in single precision.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links embeddings whose double-precision cosine similarity is at least ``min_cosine``.

    The index is fitted on a hash-based sample of at most ``sample_rows`` distinct vectors, then used to encode all
    vectors. A neighbor typically lies beyond a list boundary by about 1/sqrt(dimensions) of its distance, and lists
    are probed up to ``probe_deviations`` times that margin. A value of sqrt(dimensions) or more guarantees full
    recall. Lookup-table distances do not reduce recall, because the distance threshold is widened by each code's
    quantization error.
    """

    min_cosine: float = 0.93
    probe_deviations: float = 3.5
    subspaces: int = 8
    max_lists: int = 1_024
    sample_rows: int = 20_000
    block_rows: int = 1_024
    seed: int = 0

    def groups(self, vectors: DataFrame, within: str | None = None) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` per row.

        Vectors are compared only if they have the same length and, if ``within`` is set, the same value in that
        column. A row has no links if its id or that column is null, or if its vector is null, empty, all zeros or
        contains a null or non-finite value. Duplicate rows link to each other. Rows that share an id may cause
        their components to merge.
        """
        vector = col("embedding").cast("array<double>")
        group_key = col(within) if within else lit(0)
        is_valid = (
            col("vec_id").isNotNull()
            & group_key.isNotNull()
            & _is_finite_nonzero(vector)
        )
        keyed_df = vectors.select(
            col("vec_id").cast("long"),
            when(is_valid, fingerprint(group_key, vector)).alias("key"),
            xxhash64(group_key, size(vector)).alias("scope"),
            vector.alias("vector"),
        )
        nodes = MaterializedTable.store(
            keyed_df.filter("key IS NOT NULL")
            .groupBy("key", "scope")
            .agg(
                F.min("vec_id").alias("node"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
        )
        links = nodes.rows.filter("copies > 1").selectExpr(
            "key", "node", "node AS root", "copies - 1 AS links"
        )
        if nodes.count:
            links = links.union(materialize(self._search(nodes)))

        components = connected_components(
            links.filter("node != root").select("node", "root")
        )
        linked_nodes = components.add_to(
            links.groupBy("key", "node").agg(F.sum("links").alias("links")), "node"
        )
        component_lookup = MaterializedTable.store(
            linked_nodes.select(
                "key", "links", coalesce("component", "node").alias("component")
            )
        )
        component_id = coalesce("component", "vec_id")
        return component_lookup.add_to(keyed_df.select("vec_id", "key"), "key").select(
            "vec_id",
            zeroifnull("links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    def _fit(self, nodes: MaterializedTable) -> IvfPqIndex:
        sample_hash = pmod(xxhash64("key", lit(self.seed)), lit(nodes.count))
        sample_df = (
            nodes.rows.filter(sample_hash < self.sample_rows)
            .orderBy("key")
            .limit(self.sample_rows)
        )
        values, offsets = flatten_list_array(
            sample_df.select("vector").toArrow()["vector"]
        )
        width = self.subspaces * math.ceil(np.median(np.diff(offsets)) / self.subspaces)
        num_lists = min(self.max_lists, math.ceil(math.sqrt(nodes.count) / 4))
        return IvfPqIndex.fit(
            normalize_vectors(values, offsets, width),
            num_lists,
            self.subspaces,
            self.seed,
        )

    def _search(self, nodes: MaterializedTable) -> DataFrame:
        """Return each node's link count and local component root, for every tile in which it has links."""
        index = self._fit(nodes)
        min_cosine = self.min_cosine
        schema = ddl_to_arrow_schema(_INDEXED_SCHEMA)
        margin = cosine_to_distance(min_cosine) * min(
            1, self.probe_deviations / math.sqrt(index.width)
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _ENCODE_BATCH_SIZE):
                    chunk = batch.slice(start, _ENCODE_BATCH_SIZE)
                    yield pa.record_batch(
                        [
                            *chunk.columns,
                            *_build_index_entries(index, chunk["vector"], margin),
                        ],
                        schema=schema,
                    )

        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(index, min_cosine, tile)

        indexed_df = materialize(nodes.rows.mapInArrow(encode, _INDEXED_SCHEMA))
        stored_df = indexed_df.selectExpr("*", "home AS list", "false AS visits")
        queries_df = indexed_df.drop("code").selectExpr(
            "*", "explode(probes) AS list", "true AS visits"
        )
        combined_df = stored_df.unionByName(
            queries_df, allowMissingColumns=True
        ).withColumn("cell", struct("scope", "list"))
        tiled_df = assign_tiles(
            combined_df.drop("scope", "probes"), self.block_rows, lit(1)
        )
        return tiled_df.groupBy(*TILE_COLUMNS).applyInArrow(
            search, f"{_KEY_FIELD}, node long, root long, links long"
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _build_index_entries(index: IvfPqIndex, vectors: pa.Array, margin: float) -> list:
    """Return each vector's assigned list, PQ code, quantization error and lists to probe.

    A vector never probes a list with a lower id than its own, so each pair of lists is searched in one direction.
    """
    unit_vectors = normalize_vectors(*flatten_list_array(vectors), index.width)
    list_ids, codes, errors = index.encode(unit_vectors)
    probe_mask = index.probes(unit_vectors, list_ids, margin) & (
        np.arange(len(index.centroids)) >= list_ids[:, None]
    )
    probes = to_list_array(
        np.nonzero(probe_mask)[1], lengths_to_offsets(probe_mask.sum(axis=1))
    )
    return [list_ids, [code.tobytes() for code in codes], errors, probes]


def _search_tile(index: IvfPqIndex, min_cosine: float, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node")
    is_query = tile["visits"].to_numpy()
    stored_indices = np.flatnonzero(~is_query)
    query_indices = np.flatnonzero(is_query)
    left = right = np.zeros(0, np.int64)
    if len(stored_indices) and len(query_indices):
        rows, columns = _links(
            index, min_cosine, tile.take(stored_indices), tile.take(query_indices)
        )
        left = stored_indices[rows]
        right = query_indices[columns]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = nodes[local_connected_components(len(tile), left, right)]
    result = pa.table(
        {
            "key": tile["key"],
            "node": nodes,
            "root": roots,
            "links": link_counts.astype(np.int64),
        }
    )
    return result.filter(link_counts > 0)


def _links(
    index: IvfPqIndex, min_cosine: float, stored: pa.Table, queries: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the row indices into ``stored`` and ``queries`` of the pairs that meet the similarity threshold."""
    stored_vectors = flatten_list_array(stored["vector"])
    query_vectors = flatten_list_array(queries["vector"])
    list_id = stored["list"][0].as_py()
    codes = np.frombuffer(b"".join(stored["code"].to_pylist()), np.uint8).reshape(
        len(stored), -1
    )
    distances = index.distances(
        normalize_vectors(*query_vectors, index.width), list_id, codes
    )
    is_candidate = (
        distances
        <= cosine_to_distance(min_cosine)
        + stored["error"].to_numpy()[:, None]
        + _ROUNDING_TOLERANCE
    )
    # Drop self-matches and mirrored pairs: vectors in the same list appear on both the stored and query sides.
    stored_keys, query_keys = (
        pc.struct_field(side["key"], "high").to_numpy() for side in (stored, queries)
    )
    is_candidate &= (queries["home"].to_numpy() != list_id) | (
        stored_keys[:, None] < query_keys
    )

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    dimensions = len(stored["vector"][0])
    cosines = (
        normalize_vectors(*stored_vectors, dimensions)[rows]
        @ normalize_vectors(*query_vectors, dimensions)[columns].T
    )
    linked_rows, linked_columns = np.nonzero(
        is_candidate[np.ix_(rows, columns)] & (cosines >= min_cosine)
    )
    return rows[linked_rows], columns[linked_columns]
