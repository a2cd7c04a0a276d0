"""Find near-duplicate embeddings using one small-world graph index per shard.

Identical vectors are deduplicated, and each label's distinct vectors are hash-partitioned into shards. One task builds
a shard's graph locally and queries it with the shard's own vectors and those of half the label's other shards, so each
pair is considered only once. The task verifies every link in double precision and emits only counts and a spanning
forest.

The number of searches per vector grows with the shard count, while search cost barely grows with shard size. So once a
label has one shard per task, its shards grow instead, up to a task's memory limit. Shards are shuffled in fixed-size
blocks.

Searches are audited against brute force, and the beam is widened until the target recall is reached. Real links may be
too rare to estimate recall, so each graph is first audited with synthetic probes exactly at the threshold.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from profilemill.llm.arrays import Ragged
from profilemill.llm.corpus import (
    left_join_replacing_columns,
    limit_arrow_batch_size,
    with_component_ids,
    with_struct_fields,
    with_roots,
)
from profilemill.llm.small_world import Pairs, SmallWorld, pair_similarities
from profilemill.operators.skew import lookup_join
from profilemill.session import Scratch, materialize, shuffle_partitions

# The graph uses single precision, so its search threshold is lowered by this margin.
_ROUNDING_TOLERANCE = 1e-4
_ROWS_PER_STEP = 32
_SMALL_EDGE_COUNT = 64
_MAX_SHARD_VECTORS = 1 << 17
# Measured in total vector elements, at eight bytes each.
_MAX_SHARD_NUMBERS = 1 << 24
_BLOCK_NUMBERS = 1 << 20
_BLOCK_SCHEMA = "space long, number long, block long, shards long, nodes binary, copies binary, vectors binary"


def group_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    shard_size: int = 8192,
    degree: int = 12,
    beam: int = 32,
    min_recall: float = 0.99,
    audit_queries: int = 512,
) -> DataFrame:
    """Add ``n_links``, ``component_id``, ``kept`` and ``recall`` to rows with ``vec_id``, ``embedding`` and ``label``.

    Rows are linked if they share a label and the search finds a cosine similarity of at least ``threshold``; there are
    no false positives. ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum id in the
    connected component, and ``kept`` flags the row with that id. A row has no links if its label is null, or its vector
    is null, empty, all zeros or contains a null or non-finite value. Vectors of different lengths are never linked, and
    valid exact duplicates always are.

    ``recall`` is the lowest final recall of any audit, and is at least ``min_recall``. Empty input gives empty output,
    and existing columns with the added names are replaced. Labels with more than ``shard_size`` vectors are sharded.
    """
    if not (0 < threshold <= 1 and 0 < min_recall <= 1 and audit_queries > 0):
        raise ValueError(
            "threshold and min_recall must be above 0 and at most 1, and audit_queries positive"
        )
    spark = embeddings_df.sparkSession
    limit_arrow_batch_size(spark)
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    dedup_key = when(is_valid, struct("label", "embedding"))

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for _, host_blocks in groupby(
            blocks, lambda block: (block["space"], block["host"])
        ):
            shards = groupby(host_blocks, lambda block: block["distance"])
            distance, index_blocks = next(shards)
            if distance:
                # The host shard is empty, so there is nothing to index.
                continue
            index_shard = _Shard(index_blocks)
            index = _AuditedIndex(
                index_shard.vectors, degree, beam, threshold, min_recall, audit_queries
            )
            recall = index.audit(index_shard.vectors, own=True)
            yield _summary(index.own_links(), index_shard, index_shard, recall)
            for _, query_blocks in shards:
                for block_num, query_shard in enumerate(
                    _Shard([block]) for block in query_blocks
                ):
                    recall = recall if block_num else index.audit(query_shard.vectors)
                    yield _summary(
                        index.links(query_shard.vectors),
                        query_shard,
                        index_shard,
                        recall,
                    )

    with Scratch(spark) as scratch:
        deduped_df = (
            embeddings_df.where(is_valid)
            .groupBy(dedup_key.alias("key"))
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        )
        nodes_df = scratch.keep(
            deduped_df.withColumn("node", monotonically_increasing_id())
        )

        labeled_df = nodes_df.withColumns(
            {"label": col("key.label"), "dimensions": F.size("key.embedding")}
        )
        spaces_df = labeled_df.groupBy("label", "dimensions").agg(
            F.min("node").alias("space"), count("*").alias("vectors")
        )
        sharded_df = lookup_join(
            labeled_df,
            _with_shard_layout(spaces_df, shard_size),
            ["label", "dimensions"],
        ).select(
            "space",
            pmod(xxhash64("key"), "shards").alias("number"),
            pmod(xxhash64("key", lit("block")), "blocks").alias("block"),
            "shards",
            xxhash64("key", lit("order")).alias("draw"),
            "node",
            "copies",
            col("key.embedding").cast("array<double>").alias("vector"),
        )
        block_keys = "space", "number", "block"
        by_block = sharded_df.repartition(
            shuffle_partitions(spark), *block_keys
        ).groupBy(*block_keys)
        replicated_df = _replicate_query_shards(
            scratch.keep(by_block.applyInArrow(_pack_block, _BLOCK_SCHEMA))
        )
        partitioned_df = replicated_df.repartition(
            shuffle_partitions(spark), "space", "host"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "space", "host", "distance", "block"
        )
        matches_df = scratch.keep(
            sorted_df.mapInArrow(
                search_shards, "node long, links long, anchor long, recall double"
            )
        )
        recall = matches_df.agg(coalesce(F.min("recall"), lit(1.0))).first()[0]

        roots_df = with_roots(
            nodes_df.select("node", "first_id"),
            matches_df.select(array("node", "anchor").alias("members")),
        )
        components_df = with_component_ids(scratch.keep(roots_df)).select(
            "node", "component_id"
        )
        link_counts_df = nodes_df.join(components_df, "node").join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        results_df = materialize(
            link_counts_df.select("key", n_links.alias("n_links"), "component_id")
        )

    component_id = coalesce("component_id", "vec_id").cast("long")
    return with_struct_fields(
        left_join_replacing_columns(embeddings_df, dedup_key, results_df),
        struct(
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
            lit(recall).alias("recall"),
        ),
    )


def _with_shard_layout(spaces_df: DataFrame, shard_size: int) -> DataFrame:
    """Add the number of ``shards`` for each label's ``vectors``, and the number of ``blocks`` per shard."""
    num_vectors = col("vectors")
    num_elements = col("vectors") * col("dimensions")
    parallelism = least(
        ceil(num_vectors / shard_size), lit(shuffle_partitions(spaces_df.sparkSession))
    )
    num_shards = greatest(
        parallelism,
        ceil(num_vectors / _MAX_SHARD_VECTORS),
        ceil(num_elements / _MAX_SHARD_NUMBERS),
    )
    return spaces_df.withColumns(
        {
            "shards": num_shards,
            "blocks": ceil(num_elements / num_shards / _BLOCK_NUMBERS),
        }
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    """Pack a block into a single row, with its vectors normalized to unit length and in pseudorandom order."""
    order = np.argsort(rows["draw"].to_numpy())
    vectors = Ragged.of_lists(rows["vector"].combine_chunks()).values.reshape(
        len(rows), -1
    )[order]
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    arrays = {
        "nodes": rows["node"].to_numpy()[order],
        "copies": rows["copies"].to_numpy()[order],
        "vectors": vectors,
    }
    metadata = (
        rows.select(["space", "number", "block", "shards"]).slice(0, 1).to_pydict()
    )
    return pa.table(
        metadata | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _replicate_query_shards(shards: DataFrame) -> DataFrame:
    """Replicate each shard to every ``host`` it queries: itself and the next half of the ring, to balance the load."""
    num_shards = col("shards")
    distance = col("distance")
    replicated_df = shards.withColumn(
        "distance", explode(sequence(lit(0), shiftright(num_shards, 1)))
    )
    unique_pairs_df = replicated_df.where(
        (2 * distance < num_shards) | (col("number") < distance)
    )
    return unique_pairs_df.withColumn("host", (col("number") + distance) % num_shards)


class _Shard:
    def __init__(self, blocks: Iterable[dict]):
        buffers = {"nodes": bytearray(), "copies": bytearray(), "vectors": bytearray()}
        for block in blocks:
            for name, buffer in buffers.items():
                buffer.extend(block[name])
        self.nodes = np.frombuffer(buffers["nodes"], np.int64)
        self.copies = np.frombuffer(buffers["copies"], np.int64)
        self.vectors = np.frombuffer(buffers["vectors"], np.float64).reshape(
            len(self.nodes), -1
        )


class _AuditedIndex:
    """A graph index whose beam widens to pass each recall audit. Vectors are shuffled, so a prefix is a sample."""

    def __init__(
        self,
        vectors: np.ndarray,
        degree: int,
        beam: int,
        threshold: float,
        min_recall: float,
        sample_size: int,
    ):
        self._vectors = vectors
        self._graph = SmallWorld.build(vectors, degree, beam)
        self._beam = beam
        self._threshold = threshold
        self._min_recall = min_recall
        self._audited = sample_size
        targets = vectors[-sample_size:]
        ground_truth = np.eye(
            len(targets), len(vectors), len(vectors) - len(targets), dtype=bool
        )
        self._planted_recall = self._widen(
            _generate_probes(targets, threshold), ground_truth
        )

    def audit(self, queries: np.ndarray, own: bool = False) -> float:
        """Widen the beam until a leading sample of ``queries`` reaches the minimum recall. Return the recall."""
        sample = queries[: self._audited]
        ground_truth = np.zeros((len(sample), len(self._vectors)), bool)
        for pairs in self._compared(sample, self._threshold):
            ground_truth[pairs] = True
        if own:
            np.fill_diagonal(ground_truth, False)
        return min(self._planted_recall, self._widen(sample, ground_truth))

    def links(self, queries: np.ndarray) -> Iterator[Pairs]:
        for rows, columns in self._found(queries):
            is_match = (
                pair_similarities(queries, self._vectors, rows, columns)
                >= self._threshold
            )
            yield rows[is_match], columns[is_match]

    def own_links(self) -> Iterator[Pairs]:
        """Yield each link within the shard once.

        A link may be found from either endpoint, unless the lower-indexed one has too many links to buffer. In that
        case only the links found from that endpoint are emitted.
        """
        size = len(self._vectors)
        is_high_degree = np.zeros(size, bool)
        buffered_links = [np.zeros(0, np.int64)]
        for rows, columns in self.links(self._vectors):
            is_high_degree[np.flatnonzero(np.bincount(rows) > _SMALL_EDGE_COUNT)] = True
            lower = np.minimum(rows, columns)
            upper = np.maximum(rows, columns)
            buffered_links.append(
                (lower * size + upper)[~is_high_degree[lower] & (lower < upper)]
            )
            emit_now = is_high_degree[rows] & (rows < columns)
            yield rows[emit_now], columns[emit_now]
        yield np.divmod(np.unique(np.concatenate(buffered_links)), size)

    def _widen(self, queries: np.ndarray, ground_truth: np.ndarray) -> float:
        linked_rows = np.flatnonzero(ground_truth.any(axis=1))
        while len(linked_rows):
            true_positives = sum(
                ground_truth[linked_rows[rows], columns].sum()
                for rows, columns in self._found(queries[linked_rows])
            )
            if (
                recall := true_positives / np.count_nonzero(ground_truth)
            ) >= self._min_recall:
                return recall
            self._beam *= 2
        return 1.0

    def _found(self, queries: np.ndarray) -> Iterator[Pairs]:
        if self._beam >= len(self._vectors):
            # A beam as wide as the shard covers every vector, so fall back to brute force.
            return self._compared(queries, self._threshold - _ROUNDING_TOLERANCE)
        return self._graph.within(
            queries, self._threshold - _ROUNDING_TOLERANCE, self._beam
        )

    def _compared(self, queries: np.ndarray, min_similarity: float) -> Iterator[Pairs]:
        for start in range(0, len(queries), _ROWS_PER_STEP):
            rows, columns = np.nonzero(
                queries[start : start + _ROWS_PER_STEP] @ self._vectors.T
                >= min_similarity
            )
            yield start + rows, columns


def _generate_probes(targets: np.ndarray, similarity: float) -> np.ndarray:
    """Generate a random probe with the given cosine ``similarity`` to each unit vector in ``targets``."""
    orthogonal = np.random.default_rng(0).normal(size=targets.shape)
    orthogonal -= (orthogonal * targets).sum(axis=1, keepdims=True) * targets
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return similarity * targets + np.sqrt(1 - similarity**2) * orthogonal


def _summary(
    links: Iterator[Pairs], query_shard: _Shard, index_shard: _Shard, recall: float
) -> pa.RecordBatch:
    """Return each node in ``links`` with its count of linked rows and its component root as ``anchor``.

    The first node is always included, so that ``recall`` is reported even when there are no links.
    """
    is_self_join = query_shard is index_shard
    index_offset = 0 if is_self_join else len(query_shard.nodes)
    nodes = (
        query_shard.nodes
        if is_self_join
        else np.concatenate([query_shard.nodes, index_shard.nodes])
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows, columns in links:
        np.add.at(link_counts, rows, index_shard.copies[columns])
        np.add.at(link_counts, index_offset + columns, query_shard.copies[rows])
        _union_components(roots, rows, index_offset + columns)
    output_mask = link_counts > 0
    output_mask[0] = True
    columns = {
        "node": nodes,
        "links": link_counts,
        "anchor": nodes[roots],
        "recall": np.full(len(nodes), recall),
    }
    return pa.record_batch(
        {name: values[output_mask] for name, values in columns.items()}
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union linked components in place. On entry and exit, ``roots`` maps each node to its component's lowest index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
