"""Group near-duplicate documents into classes using DartMinHash LSH and exact verification.

Texts that share a signature band are candidates, but candidate pairs are never materialised:

1. Exact duplicates are reduced to one representative.
2. Each text is compared with its leader, the candidate with the smallest id. This connects nearly
   all members of a duplicate group in linear time, regardless of the group's size.
3. If an LSH bucket still spans multiple classes, members outside the class of its smallest id
   (the probes) are compared with all other members, in tiles of bounded size. If there are many
   probes, e.g. when a site's pages share a long footer, a single shingle aggregation first prunes
   documents with too much unique text to reach the similarity threshold.

Bucket sizes are never capped, so the classes include every link that an exhaustive comparison of
the candidates would find.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from bizhours.llm.darts import WeightedSets, compute_band_keys, compute_signatures
from bizhours.llm.frames import (
    filter_by_id,
    map_batches,
    slice_batches,
    store,
    valid_utf8_text,
)
from bizhours.operators.components import connected_components
from bizhours.operators.grouping import first_per_group
from bizhours.operators.skew import salted_join
from bizhours.scratch import release

_SIGNATURE_BATCH_SIZE = 64
_MEMBER_BYTES = 1024
_EPSILON = 1e-9
# Above this many probe blocks, counting a pool's shingles is cheaper than replicating its texts.
_LARGE_POOL_BLOCKS = 4


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle: int = 5,
    bands: int = 25,
    band_size: int = 5,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id` (the smallest id in its class) and `class_size`.

    Two texts are linked if the weighted Jaccard similarity of their shingles is at least
    `threshold`, and classes are the connected components. Shingles are n-grams of `shingle` words,
    split on ASCII whitespace with A-Z lowercased, and are weighted by 1 + ln(count). Every link is
    verified on the full texts. The false negative probability for a pair with similarity s is
    (1 - s^band_size)^bands: by default 1 in 20,000 at 0.8 and 1 in 5 billion at 0.9. Each
    comparison tile contains two blocks of about `block_bytes` of text.

    A text shorter than `shingle` words is a single shingle, so null, empty and blank texts form
    one class. Rows with a null `doc_id` are excluded. Rows with the same `doc_id` are treated as
    one document, which can be linked through any of its texts.
    """
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text()).filter(
        "doc_id IS NOT NULL"
    )
    hashed_texts = texts.withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "size": F.octet_length("text")}
    )
    schema = "doc_id long, digest binary, size int, bands array<long>"
    signatures = store(
        map_batches(
            hashed_texts,
            partial(_compute_signatures, shingle, bands, band_size),
            schema,
        )
    )
    unique_docs = store(
        signatures.groupBy("digest").agg(
            F.expr("min(doc_id) AS doc_id"),
            F.expr("count(*) AS copies"),
            F.expr("any_value(size) AS size"),
            F.expr("any_value(bands) AS bands"),
        )
    )
    canonical_ids = unique_docs.filter("copies > 1").selectExpr("digest", "doc_id AS a")
    exact_links = salted_join(
        signatures.selectExpr("digest", "doc_id AS b"), canonical_ids, ["digest"]
    )

    members = _bucket_members(unique_docs)
    candidates = store(
        members.groupBy("doc_id").agg(
            F.min("leader").alias("leader"), F.max("size").alias("size")
        )
    )
    candidate_texts = store(filter_by_id(texts, candidates, "semi"))
    find_links = partial(_find_links, candidate_texts, threshold, shingle, block_bytes)

    leader_classes = store(
        connected_components(find_links(_build_leader_pools(candidates)))
    )
    links = leader_classes.selectExpr("component AS a", "node AS b").union(
        exact_links.select("a", "b")
    )
    classes = connected_components(
        links.union(find_links(_build_unresolved_pools(members, leader_classes)))
    )
    result = store(
        signatures.select("doc_id")
        .distinct()
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "nvl(component, doc_id) AS class_id",
            "nvl(size, 1L) AS class_size",
        )
    )
    release(
        signatures, unique_docs, members, candidates, candidate_texts, leader_classes
    )
    return result


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each class from `near_duplicate_classes`.

    Ties on id are broken by text in descending order. All rows with a null id are kept.
    """
    duplicates = near_duplicate_classes(docs, **options).filter("doc_id != class_id")
    canonical_docs = filter_by_id(docs, duplicates, "anti")
    repeated_ids = store(docs.groupBy("doc_id").count().filter("count > 1"))
    if repeated_ids.isEmpty():
        return canonical_docs
    tied_rows = filter_by_id(canonical_docs, repeated_ids, "semi").select(
        F.struct("*").alias("row")
    )
    deduplicated = first_per_group(
        tied_rows, ["row.doc_id"], [F.desc("row.text")]
    ).select("row.*")
    return filter_by_id(canonical_docs, repeated_ids, "anti").union(deduplicated)


def _compute_signatures(shingle: int, bands: int, band_size: int, batches):
    for batch in slice_batches(batches):
        for start in range(0, len(batch), _SIGNATURE_BATCH_SIZE):
            rows = batch.slice(start, _SIGNATURE_BATCH_SIZE)
            sets = WeightedSets.of_shingles(rows["text"], shingle)
            keys = compute_band_keys(compute_signatures(sets, bands * band_size), bands)
            keys_by_row = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * bands, keys.ravel()
            )
            yield rows.drop_columns("text").append_column("bands", keys_by_row)


def _bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return the members of multi-document LSH buckets, with each bucket's smallest id as `leader`."""
    doc_bands = unique_docs.select("doc_id", "size", F.explode("bands").alias("band"))
    buckets = store(
        doc_bands.groupBy("band")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .filter("leader < last")
        .drop("last")
    )
    return store(salted_join(doc_bands, buckets, ["band"]))


def _build_leader_pools(candidates: DataFrame) -> DataFrame:
    """Build one pool for each leader and its candidates, with the leader as the only probe."""
    non_leaders = candidates.filter("doc_id != leader")
    leaders = candidates.join(
        non_leaders.selectExpr("leader AS doc_id").distinct(), "doc_id"
    )
    common_columns = ("doc_id", "size", "doc_id AS class_id")
    return non_leaders.selectExpr(
        "leader AS pool", *common_columns, "false AS probe"
    ).union(leaders.selectExpr("doc_id AS pool", *common_columns, "true AS probe"))


def _build_unresolved_pools(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Pool multi-class buckets by their smallest class id, marking other classes' members as probes."""
    joined = members.join(
        classes.selectExpr("node AS doc_id", "component"), "doc_id", "left"
    )
    class_id = F.coalesce("component", "doc_id").alias("class_id")
    member_classes = store(joined.select("band", "doc_id", "size", class_id))
    unresolved_buckets = store(
        member_classes.groupBy("band")
        .agg(F.min("class_id").alias("pool"), F.max("class_id").alias("last"))
        .filter("pool < last")
    )
    return (
        salted_join(member_classes, unresolved_buckets, ["band"])
        .selectExpr("pool", "doc_id", "size", "class_id", "class_id != pool AS probe")
        .distinct()
    )


def _find_links(
    texts: DataFrame, threshold: float, shingle: int, block_bytes: int, pools: DataFrame
) -> DataFrame:
    """Find links (`a`, `b`) between classes by comparing each probe with every member of its pool.

    Probes and non-probes are hash-partitioned into separate blocks. Each tile pairs a probe block
    with one other block, so a large pool with few probes needs only a single pass.
    """
    pools = store(pools)
    counts = _block_counts(pools, block_bytes)
    large_pools = counts.filter(F.col("probing") > _LARGE_POOL_BLOCKS)
    if not large_pools.isEmpty():
        pruned_pools = _prune_candidates(pools, large_pools, texts, threshold, shingle)
        release(pools, counts)
        pools = pruned_pools
        counts = _block_counts(pruned_pools, block_bytes)
    block_expr = "IF(probe, pmod(xxhash64(doc_id), probing), probing + pmod(xxhash64(doc_id), resting))"
    partners_expr = (
        "array_remove(sequence(0, probing + IF(probe, resting, 0) - 1), block)"
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        sets = WeightedSets.of_shingles(tile["text"], shingle)
        links = np.array(
            _spanning_links(sets, tile["class_id"].to_numpy(), threshold), np.int64
        )
        return pa.table(list(links.reshape(-1, 2).T), names=["a", "b"])

    links = store(
        salted_join(pools, counts, ["pool"])
        .withColumn("block", F.expr(block_expr))
        .join(texts, "doc_id")
        .selectExpr(
            "pool", "block", "class_id", "text", f"explode({partners_expr}) AS partner"
        )
        .groupBy("pool", F.least("block", "partner"), F.greatest("block", "partner"))
        .applyInArrow(find_tile_links, "a long, b long")
    )
    release(pools, counts)
    return links


def _block_counts(pools: DataFrame, block_bytes: int) -> DataFrame:
    """Count the probe (`probing`) and non-probe (`resting`) blocks of each pool that has probes.

    There is always at least one non-probe block, so a single probe block still gets a tile.
    """
    num_blocks_sql = f"ceil(sum(IF({{}}, size + {_MEMBER_BYTES}, 0)) / {block_bytes})"
    counts = pools.groupBy("pool").agg(
        F.expr(num_blocks_sql.format("probe")).alias("probing"),
        F.greatest(F.expr(num_blocks_sql.format("NOT probe")), F.lit(1)).alias(
            "resting"
        ),
    )
    return store(counts.filter("probing > 0"))


def _prune_candidates(
    pools: DataFrame,
    large_pools: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle: int,
) -> DataFrame:
    """Return `pools` without the members of `large_pools` that cannot link to another class.

    The fraction of a text's shingle weight shared with other classes is an upper bound on its
    similarity to any text in those classes.
    """
    flagged_pools = store(
        salted_join(pools, large_pools.select("pool", "probing"), ["pool"], "left")
    )
    large_pool_rows = flagged_pools.filter("probing IS NOT NULL")
    members = (
        large_pool_rows.select("doc_id", "class_id").distinct().join(texts, "doc_id")
    )
    schema = "doc_id long, class_id long, element long, share double"
    shingles = store(
        map_batches(members, partial(_compute_shingle_shares, shingle), schema)
    )
    spans_classes = F.expr("min(class_id) < max(class_id) AS mixed")
    shared_shingles = store(
        shingles.groupBy("element").agg(spans_classes).filter("mixed")
    )
    candidates = (
        salted_join(shingles, shared_shingles, ["element"], "semi")
        .groupBy("doc_id")
        .agg(F.sum("share").alias("reach"))
        .filter(F.col("reach") >= threshold - 2 * _EPSILON)
    )
    retained = flagged_pools.filter("probing IS NULL").unionByName(
        large_pool_rows.join(candidates, "doc_id", "semi")
    )
    pruned_pools = store(retained.drop("probing"))
    release(flagged_pools, shingles, shared_shingles)
    return pruned_pools


def _compute_shingle_shares(shingle: int, batches):
    for batch in slice_batches(batches):
        sets = WeightedSets.of_shingles(batch["text"], shingle)
        row_indices = lengths_to_row_indices(sets.sizes)
        yield (
            batch.drop_columns("text")
            .take(row_indices)
            .append_column("element", pa.array(sets.elements.view(np.int64)))
            .append_column("share", pa.array(sets.weights / sets.totals[row_indices]))
        )


def _spanning_links(
    sets: WeightedSets, classes: np.ndarray, threshold: float
) -> list[tuple]:
    """Return the links of a spanning forest connecting the `classes` that contain similar sets."""
    classes, rows, totals = (
        classes.copy(),
        lengths_to_row_indices(sets.sizes),
        sets.totals,
    )

    def is_similar(row: int, others: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        return overlap >= (threshold - _EPSILON) * (
            totals[row] + totals[others] - overlap
        )

    # Only elements shared across classes can link them. Their weight is an upper bound on any
    # overlap, so texts that merely quote the same passage are pruned without being compared.
    elements, columns = np.unique(sets.elements, return_inverse=True)
    element_class = np.empty(len(elements), classes.dtype)
    element_class[columns] = classes[rows]
    is_shared = (
        np.bincount(columns, element_class[columns] != classes[rows])[columns] > 0
    )
    rows = rows[is_shared]
    columns = columns[is_shared]
    weights = sets.weights[is_shared]
    max_overlap = np.bincount(rows, weights, len(totals))
    sizes = np.bincount(rows, minlength=len(totals))
    offsets = lengths_to_offsets(sizes)

    links, row_weights = [], np.zeros(len(elements))
    candidates = np.flatnonzero(max_overlap >= (threshold - _EPSILON) * totals)
    for position, row in enumerate(candidates):
        others = candidates[position + 1 :]
        others = others[classes[others] != classes[row]]
        others = others[
            is_similar(row, others, np.minimum(max_overlap[row], max_overlap[others]))
        ]
        if not len(others):
            continue
        row_entries = slice(*offsets[row : row + 2])
        other_entries = concat_ranges(offsets[others], sizes[others])
        row_weights[columns[row_entries]] = weights[row_entries]
        min_weights = np.minimum(
            row_weights[columns[other_entries]], weights[other_entries]
        )
        row_weights[columns[row_entries]] = 0
        overlap = np.bincount(
            lengths_to_row_indices(sizes[others]), min_weights, len(others)
        )
        matched_classes = np.unique(classes[others[is_similar(row, others, overlap)]])
        links += [(classes[row], class_id) for class_id in matched_classes]
        classes[np.isin(classes, matched_classes)] = classes[row]
    return links
