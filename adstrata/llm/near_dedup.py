"""Group near duplicates using MinHash LSH, Bayesian pruning and exact Jaccard verification.

1. Sketch every text, and collapse documents with identical shingle sets into one representative.
2. Select representatives that share an LSH bucket as candidates. Sort them to co-locate each
   bucket's members, and partition them into blocks of bounded size.
3. Compare documents within each block, and against the lowest-id members of some of its buckets.
   This resolves a cluster of highly similar documents of any size at linear cost.
4. Reassign blocks by component to co-locate the remaining unmatched documents. Where a bucket still
   spans several components, compare only the affected blocks in a second pass.

A tile is a pair of blocks (or one block with itself) compared in a single task. Document pairs
exist only inside that task, which returns at most one edge per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from adstrata.llm.batches import iter_chunks, rows_to_binary, text_or_empty
from adstrata.llm.components import connected_components, local_components
from adstrata.llm.frames import with_global_offsets, prefilter_by_key, materialize
from adstrata.llm.minhash import (
    ShingleSets,
    MinHashConfig,
    bayesian_prune_pairs,
    has_matching_band,
)

# Target number of shingles per block. Each document adds an overhead of 1/1000 of this budget,
# which also bounds the number of documents per block.
BLOCK_SHINGLES = 600_000

_DUPLICATE_SALT_BUCKETS = 256
_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's connected component of near duplicates,
    and only that document is marked ``kept``. Every edge is verified on the full shingle sets, and
    bucket sizes are not capped. ``block_shingles`` bounds task memory without changing the result.

    Text that is null or has no words has no shingles and no edges. Rows with a null id also have no
    edges, and are kept. Rows that share an id count as one document that can match through any of
    its texts, and each gets an output row. Other columns are ignored, and empty input returns no
    rows.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets = materialize(
        sketches.filter(is_matchable)
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    exact_edges = _link_exact_duplicates(sketches.filter(is_matchable), distinct_sets)

    candidates = _assign_blocks(
        _find_lsh_candidates(distinct_sets, similarity), block_shingles
    )
    prefiltered_texts = prefilter_by_key(texts, candidates, "doc_id")
    candidate_texts = materialize(
        prefiltered_texts.join(
            candidates.hint("shuffle_hash"), "doc_id", "semi"
        ).distinct()
    )

    def find_edges(tiles: DataFrame, block_assignments: DataFrame) -> DataFrame:
        tile_members = tiles.join(
            block_assignments.select("doc_id", "block", "component"), "doc_id"
        )
        return _links(
            candidate_texts.join(tile_members.hint("shuffle_hash"), "doc_id"),
            similarity,
        )

    initial_components = connected_components(
        find_edges(_intra_block_tiles(candidates), candidates)
    )
    initial_blocks = candidates.drop("component").withColumnRenamed(
        "block", "first_block"
    )
    regrouped = _assign_blocks(
        _with_component(initial_blocks, initial_components, "component"), block_shingles
    )
    remaining_edges = find_edges(_unresolved_tiles(regrouped), regrouped)
    components = connected_components(
        initial_components.unionByName(remaining_edges).unionByName(exact_edges)
    )

    groups = _with_component(
        sketches.select("doc_id", "n_shingles"), components, "component_id"
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` marks as kept, unchanged.

    Rows with the same id and text are deduplicated to an arbitrary one. All rows with a null id
    are kept.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, similarity)
        .groupBy(col("doc_id").cast(docs.schema["doc_id"].dataType), "kept")
        .count()
        .filter("doc_id is not null and (not kept or count > 1)")
    )
    repeated_kept_ids = duplicate_ids.filter("kept")
    deduplicated_docs = prefilter_by_key(
        docs, repeated_kept_ids, "doc_id"
    ).dropDuplicates(["doc_id", "text"])
    # Use a shuffle hash join to avoid sorting rows that carry the full text.
    unaffected_docs = docs.join(
        duplicate_ids.hint("shuffle_hash"),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )
    return unaffected_docs.unionByName(
        deduplicated_docs.join(repeated_kept_ids, "doc_id", "semi")
    )


def _compute_sketches(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = ShingleSets(chunk["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "fingerprint": rows_to_binary(shingle_sets.fingerprints()),
                "signature": rows_to_binary(shingle_sets.signatures(similarity.hashes)),
            }
        )


def _link_exact_duplicates(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return edges connecting each document to the representative of its shingle set.

    Documents connect through the smallest id in their salt bucket. This avoids skew, since a
    heavily duplicated set is never shuffled to a single task.
    """
    salted_window = Window.partitionBy(
        "fingerprint", pmod(xxhash64("doc_id"), _DUPLICATE_SALT_BUCKETS)
    )
    salted_edges = sketches.select(
        "fingerprint",
        col("doc_id").alias("node"),
        F.min("doc_id").over(salted_window).alias("parent"),
    )
    bucket_roots = salted_edges.filter("node = parent").join(
        distinct_sets, "fingerprint"
    )
    return salted_edges.drop("fingerprint").union(bucket_roots.select("node", "doc_id"))


def _find_lsh_candidates(
    distinct_sets: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the documents that share an LSH bucket, each as a singleton component.

    ``buckets`` lists a document's shared buckets. ``anchor`` is the smallest id across all of them,
    and ``nominee`` is the smallest id in one chosen pseudo-randomly.
    """
    band_width = similarity.band_hashes
    bucket_keys = [
        xxhash64(lit(band), substring("signature", 1 + band * band_width, band_width))
        for band in range(similarity.bands)
    ]
    bucket = explode(array(*bucket_keys)).alias("bucket")
    bucket_members = distinct_sets.select("doc_id", "n_shingles", bucket)
    shared_buckets = materialize(
        bucket_members.groupBy("bucket")
        .agg(F.min("doc_id").alias("smallest"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    return (
        bucket_members.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            col("doc_id").alias("component"),
            F.max("n_shingles").alias("n_shingles"),
            collect_set("bucket").alias("buckets"),
            F.min("smallest").alias("anchor"),
            min_by("smallest", xxhash64("doc_id", "bucket")).alias("nominee"),
        )
    )


def _assign_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Add a ``block`` column that co-locates candidates by anchor, then by component."""
    size = least(col("n_shingles") + block_shingles // 1000, lit(block_shingles))
    sort_keys = ("anchor", "component", "doc_id")
    with_offsets = with_global_offsets(
        candidates.withColumn("size", size), "size", *sort_keys
    )
    block = floor(col("start") / block_shingles)
    return with_offsets.withColumn("block", block).drop("start", "size")


def _intra_block_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block, containing its documents' ids and their ``nominee`` ids."""
    doc_id = explode(array("doc_id", "nominee")).alias("doc_id")
    block = col("block")
    return candidates.select(block.alias("low"), block.alias("high"), doc_id).distinct()


def _unresolved_tiles(regrouped: DataFrame) -> DataFrame:
    """Return block pairs (``low``, ``high``) that may have undiscovered edges, with ids to compare.

    A cell is the set of documents in one (bucket, block) group. Cells entirely in the bucket's
    dominant component need not be compared with each other; every other cell is compared with all
    cells in its bucket. Buckets that fit in a single block in the first pass are skipped.
    """
    single_component = when(
        F.min("component") == F.max("component"), F.min("component")
    )
    block_range_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    first_block = col("first_block")
    cells = materialize(
        regrouped.withColumns({"first": first_block, "last": first_block})
        .withColumn("bucket", explode("buckets"))
        .groupBy("bucket", "block")
        .agg(
            collect_set("doc_id").alias("ids"),
            single_component.alias("only"),
            *block_range_aggs,
        )
    )
    unresolved_buckets = materialize(
        cells.groupBy("bucket", "only")
        .agg(count("*").alias("cells"), count("only").alias("pure"), *block_range_aggs)
        .groupBy("bucket")
        .agg(
            max_by("only", struct("pure", "only")).alias("prevailing"),
            ((F.sum("cells") > F.max("pure")) & (F.min("first") < F.max("last"))).alias(
                "open"
            ),
        )
        .filter("open")
    )
    is_resolved = coalesce(col("only") == col("prevailing"), lit(False))
    flagged_cells = materialize(
        cells.join(unresolved_buckets, "bucket").select(
            "bucket", "block", "ids", is_resolved.alias("settled")
        )
    )
    left_cells = flagged_cells.filter("not settled").alias("this")
    right_cells = flagged_cells.alias("other")
    blocks = col("this.block"), col("other.block")
    doc_ids = array_distinct(flatten(collect_list(concat("this.ids", "other.ids"))))
    return (
        left_cells.join(right_cells, "bucket")
        .filter("other.settled or this.block <= other.block")
        .groupBy(least(*blocks).alias("low"), greatest(*blocks).alias("high"))
        .agg(explode(doc_ids).alias("doc_id"))
    )


def _links(routed: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Find near duplicates within each tile, and return edges between their components."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        component_ids, labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        left, right = _find_verified_pairs(tile, labels, similarity)
        roots = local_components(len(component_ids), labels[left], labels[right])
        is_merged = roots != np.arange(len(roots))
        return pa.table(
            {
                "node": component_ids[is_merged],
                "parent": component_ids[roots[is_merged]],
            }
        )

    tiles = routed.select("low", "high", "block", "component", "text").groupBy(
        "low", "high"
    )
    return tiles.applyInArrow(find_tile_edges, "node long, parent long")


def _find_verified_pairs(
    tile: pa.Table, labels: np.ndarray, similarity: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-component row pairs that pass LSH, pruning and the exact Jaccard check."""
    shingle_sets = ShingleSets(tile["text"].combine_chunks(), similarity.shingle_words)
    signatures = shingle_sets.signatures(similarity.hashes)
    low, high, block = (tile[name].to_numpy() for name in ("low", "high", "block"))
    is_intra_block = low[0] == high[0]
    rows, columns = (
        np.flatnonzero((is_intra_block | (block == side)) & (shingle_sets.sizes > 0))
        for side in (low, high)
    )
    candidate_mask = has_matching_band(
        signatures[rows], signatures[columns], similarity
    )
    candidate_mask &= labels[rows, None] != labels[columns]
    row, column = np.nonzero(
        np.triu(candidate_mask) if is_intra_block else candidate_mask
    )

    left, right = bayesian_prune_pairs(
        signatures, rows[row], columns[column], similarity
    )
    n_shared = shingle_sets.intersections(left, right)
    is_similar = 100 * n_shared >= similarity.percent * (
        shingle_sets.sizes[left] + shingle_sets.sizes[right] - n_shared
    )
    return left[is_similar], right[is_similar]


def _with_component(rows: DataFrame, components: DataFrame, name: str) -> DataFrame:
    labels = components.select(col("node").alias("doc_id"), col("parent").alias(name))
    joined = rows.join(labels.hint("shuffle_hash"), "doc_id", "left")
    return joined.withColumn(name, coalesce(name, "doc_id"))
