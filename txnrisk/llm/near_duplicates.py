"""Near-duplicate document detection using MinHash LSH and odd sketches, verified against full shingle sets.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a band key form a bucket.
Buckets are never expanded into all pairs. The first pass compares each member with the bucket's hub (its most
connected member), which links a group of duplicates with one comparison per duplicate. The second pass compares the
unmatched nodes, those still outside their bucket's largest component, with all other members.

Comparisons run in tiles of bounded size, in two stages. Sketches alone select the nodes that have a candidate match,
and only those nodes are then verified against their texts. Each tile returns a spanning forest of its edges.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm.arrays import (
    flatten_list_array,
    gather_sequences,
    lengths_to_offsets,
    slice_batch,
    to_list_array,
)
from txnrisk.llm.components import connected_components
from txnrisk.llm.frames import MaterializedTable, map_arrow_slices
from txnrisk.llm.odd_sketch import OddSketcher, compute_shingle_sets
from txnrisk.llm.tiles import TILE_COLUMNS, assign_tiles
from txnrisk.storage import materialize

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, buckets array<long>, sketch array<long>"
_SCREENED_SCHEMA = "node long, component long, cell long, visits boolean, n_shingles long, sketch array<long>, row int, col int"
# When sizing a tile's blocks, a long document counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 1024


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose word shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Rows with a null or blank text (an empty shingle set) or a null id are never linked. Rows with the same id but
    different texts share their links. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketcher: OddSketcher = OddSketcher()
    block_rows: int = 1024

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row."""
        docs = docs.select(col("doc_id").cast("long"), "text")
        sketches = materialize(
            map_arrow_slices(docs, self._comparer.sketch, _SKETCH_SCHEMA)
        )
        is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        first_value_aggs = (
            first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
        )
        nodes = materialize(
            sketches.filter(is_linkable)
            .groupBy("set_key")
            .agg(
                F.min("doc_id").alias("node"),
                count("*").alias("copies"),
                *first_value_aggs,
            )
        )
        duplicate_nodes = (
            self._components(nodes, docs)
            .add_to(nodes, "node")
            .filter("copies > 1 OR component IS NOT NULL")
        )
        component_lookup = MaterializedTable.store(
            duplicate_nodes.select(
                "set_key", coalesce("component", "node").alias("component")
            )
        )
        component = coalesce(when(is_linkable, col("component")), "doc_id")
        return component_lookup.add_to(sketches, "set_key").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep the rows with the smallest id in each group, deduplicating rows with the same id and text."""
        id_stats = (
            self.groups(docs)
            .groupBy("doc_id")
            .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        )
        duplicate_ids = id_stats.filter(
            "doc_id IS NOT NULL AND (NOT kept OR rows > 1)"
        ).select("doc_id", "kept")
        keep_flags = MaterializedTable.store(
            duplicate_ids, repeated=col("kept").cast("int")
        )
        flagged_docs = keep_flags.beside(docs, col("doc_id"))
        retained = flagged_docs.filter("kept IS NULL").select("row")
        if keep_flags.totals["repeated"]:
            deduplicated = (
                flagged_docs.filter("kept")
                .groupBy("doc_id", "row.text")
                .agg(first("row").alias("row"))
            )
            retained = retained.union(deduplicated.select("row"))
        return retained.select("row.*")

    @property
    def _comparer(self) -> _CandidateComparator:
        return _CandidateComparator(self.shingle_words, self.min_percent, self.sketcher)

    def _components(self, nodes: DataFrame, docs: DataFrame) -> MaterializedTable:
        node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
        shared_buckets = MaterializedTable.store(
            node_buckets.groupBy("bucket")
            .agg(count("*").alias("members"))
            .filter("members > 1")
        )
        members = materialize(shared_buckets.matches(node_buckets, "bucket"))
        node_degrees = members.groupBy("node").agg(F.sum("members").alias("reach"))
        node_features = MaterializedTable.store(
            node_degrees.join(nodes.select("node", "n_shingles", "sketch"), "node")
        )

        components = connected_components(
            self._links(
                _assign_hub_candidates(node_features.add_to(members, "node")),
                node_features,
                docs,
            )
        )
        labeled_members = components.add_to(members, "node").withColumn(
            "component", coalesce("component", "node")
        )
        largest_component = min_by(
            "component", struct(-col("count"), "component")
        ).alias("largest")
        component_sizes = labeled_members.groupBy("bucket", "component").count()
        mixed_buckets = MaterializedTable.store(
            component_sizes.groupBy("bucket")
            .agg(largest_component, count("*").alias("parts"))
            .filter("parts > 1")
        )
        if not mixed_buckets.count:
            return components
        extra_edges = self._links(
            _assign_unmatched_candidates(
                mixed_buckets.matches(labeled_members, "bucket")
            ),
            node_features,
            docs,
        )
        return connected_components(components.rows.union(extra_edges))

    def _links(
        self, candidates: DataFrame, node_features: MaterializedTable, docs: DataFrame
    ) -> DataFrame:
        """Return enough edges to connect each probe node (``visits``) to all similar build nodes in its cell."""
        comparator = self._comparer

        def screen(tile: pa.Table) -> pa.Table:
            return comparator.screen(tile)

        def confirm(tile: pa.Table) -> pa.Table:
            return comparator.confirm(tile)

        candidate_features = node_features.add_to(candidates.distinct(), "node").drop(
            "reach"
        )
        tiles = assign_tiles(
            candidate_features,
            self.block_rows,
            1 + floor(col("n_shingles") / _SHINGLES_PER_ROW),
        )
        screened = materialize(
            tiles.groupBy(*TILE_COLUMNS).applyInArrow(screen, _SCREENED_SCHEMA)
        )

        # Salt the join to avoid skew: the text of a node that appears in many tiles is spread over several tasks.
        salt_counts = MaterializedTable.store(
            screened.groupBy("node").agg(
                ceil(count("*") / self.block_rows).alias("salts")
            )
        )
        candidate_docs = salt_counts.matches(docs, "doc_id").distinct()
        texts = candidate_docs.selectExpr(
            "doc_id AS node", "text", "explode(sequence(0, salts - 1)) AS salt"
        )
        salted = salt_counts.add_to(screened, "node").withColumn(
            "salt", pmod(xxhash64(*TILE_COLUMNS), "salts")
        )
        return (
            salted.join(texts, ["node", "salt"])
            .groupBy(*TILE_COLUMNS)
            .applyInArrow(confirm, "node long, other long")
        )


def _assign_hub_candidates(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's hub, the member with the largest total bucket size."""
    hubs = MaterializedTable.store(
        members.groupBy("bucket").agg(
            max_by("node", struct("reach", "node")).alias("cell")
        )
    )
    return hubs.add_to(members, "bucket").selectExpr(
        "node", "node AS component", "cell", "node != cell AS visits"
    )


def _assign_unmatched_candidates(members: DataFrame) -> DataFrame:
    """Assign each member to a cell keyed by the largest component of its largest bucket.

    Unmatched nodes probe the cells of all members of their bucket.
    """
    primary_cell = max_by("largest", struct("members", "largest")).alias("cell")
    members_with_cell = MaterializedTable.store(
        members.groupBy("node").agg(primary_cell)
    ).add_to(members, "node")
    bucket_cells = MaterializedTable.store(
        members_with_cell.groupBy("bucket").agg(collect_set("cell").alias("cells"))
    )
    unmatched = bucket_cells.add_to(members.filter("component != largest"), "bucket")
    build_side = members_with_cell.selectExpr(
        "node", "component", "cell", "false AS visits"
    )
    return build_side.union(
        unmatched.selectExpr("node", "component", "explode(cells)", "true")
    )


@dataclass(frozen=True)
class _CandidateComparator:
    """Sketching and comparison logic that runs on executors."""

    shingle_words: int
    min_percent: int
    sketcher: OddSketcher

    def sketch(self, docs: pa.RecordBatch) -> list:
        shingle_sets = compute_shingle_sets(docs["text"], self.shingle_words)
        minhashes = self.sketcher.minhashes(shingle_sets)
        matrices = self.sketcher.band_keys(minhashes), self.sketcher.sketches(minhashes)
        list_arrays = (
            to_list_array(
                matrix.ravel(), matrix.shape[1] * np.arange(len(shingle_sets) + 1)
            )
            for matrix in matrices
        )
        return [
            docs["doc_id"],
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            *list_arrays,
        ]

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows that have at least one candidate match in the tile."""
        probe_rows, build_rows, pair_mask = self._likely_pairs(tile)
        return tile.take(
            np.concatenate(
                [probe_rows[pair_mask.any(axis=1)], build_rows[pair_mask.any(axis=0)]]
            )
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the candidate pairs whose exact Jaccard similarity meets the threshold."""
        probe_rows, build_rows, pair_mask = self._likely_pairs(tile)
        chunks = (
            chunk
            for batch in tile.select(["text"]).to_batches()
            for chunk in slice_batch(batch)
        )
        shingle_sets = [
            shingles
            for chunk in chunks
            for shingles in compute_shingle_sets(chunk["text"], self.shingle_words)
        ]
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        offsets = lengths_to_offsets(list(map(len, shingle_sets)))
        in_probe_set = np.zeros(len(unique_shingles), bool)
        initial_component = tile["component"].to_numpy()
        component = initial_component.copy()
        for probe_row, is_candidate in zip(probe_rows, pair_mask):
            candidate_rows = build_rows[
                is_candidate & (component[build_rows] != component[probe_row])
            ]
            probe_shingles, (candidate_shingles, candidate_offsets) = shingle_ids[
                offsets[probe_row] : offsets[probe_row + 1]
            ], gather_sequences(shingle_ids, offsets, candidate_rows)
            in_probe_set[probe_shingles] = True
            overlap = np.diff(
                lengths_to_offsets(in_probe_set[candidate_shingles])[candidate_offsets]
            )
            in_probe_set[probe_shingles] = False
            is_similar = (overlap > 0) & (
                100 * overlap
                >= self.min_percent
                * (len(probe_shingles) + np.diff(candidate_offsets) - overlap)
            )
            components_to_merge = component[
                np.append(candidate_rows[is_similar], probe_row)
            ]
            component[np.isin(component, components_to_merge)] = (
                components_to_merge.min()
            )
        return pa.table({"node": initial_component, "other": component}).filter(
            initial_component != component
        )

    def _likely_pairs(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe and build row indices, and a mask of the pairs that pass the size and sketch filters."""
        is_probe, sizes, component = (
            tile[name].to_numpy() for name in ("visits", "n_shingles", "component")
        )
        sketches = flatten_list_array(tile["sketch"])[0].reshape(len(tile), -1)
        estimates = self.sketcher.similarities(sketches[is_probe], sketches[~is_probe])
        min_sizes, max_sizes = (
            ufunc.outer(sizes[is_probe], sizes[~is_probe])
            for ufunc in (np.minimum, np.maximum)
        )
        pair_mask = estimates >= self.sketcher.lowest_estimate(self.min_percent / 100)
        pair_mask &= (100 * min_sizes >= self.min_percent * max_sizes) & (
            component[is_probe, None] != component[~is_probe]
        )
        return np.flatnonzero(is_probe), np.flatnonzero(~is_probe), pair_mask
