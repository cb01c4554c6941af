"""Exact top-k overlap search for small sets, without generating a row for every pair.

Two sets are compared using their rarest shared item as the blocking key, so only their more
popular items can add to the overlap. Truncated to that prefix, many sets deduplicate to the same
*variant*, especially for the most popular items: the n-th has at most 2^(n-1) variants,
regardless of how many sets contain it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.operators.grouping import top_per_group
from bizhours.operators.skew import salted_join
from bizhours.scratch import materialize

VARIANTS_PER_BLOCK = 20_000


def find_most_similar_sets(sets: DataFrame, min_shared: int, places: int) -> DataFrame:
    """Return (`id`, `other_id`) pairs whose `items` overlap by at least `min_shared`.

    Ids are strings, and items are integers in one global order, most popular first. The result
    may contain duplicates. It includes each set's top `places` matches (largest overlap, then
    smallest id, self-matches included) and has the same connected components as the full set of
    qualifying pairs.
    """
    prefixes = materialize(
        sets.selectExpr("id", "items", "posexplode(items) AS (position, item)")
        .filter(f"position + 1 >= {min_shared}")
        .selectExpr("id", "item", "slice(items, 1, position) AS rest")
    )
    variants = materialize(
        top_per_group(prefixes, ["item", "rest"], ["id"], places)
        .groupBy("item", "rest")
        .agg(F.expr("sort_array(collect_list(id)) AS ids"))
    )
    block_counts = variants.groupBy("item").agg(
        F.expr(f"ceil(count(*) / {VARIANTS_PER_BLOCK}) AS blocks")
    )
    block_assignments = salted_join(variants, block_counts, ["item"]).selectExpr(
        *variants.columns,
        "pmod(xxhash64(rest), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiles = block_assignments.selectExpr(
        *variants.columns,
        "stack(2, own, other, true, other, own, false) AS (row, column, asks)",
    )
    schema = "item long, first_id string, best array<string>, links array<string>"
    search = _make_tile_search(min_shared, places)
    matches = materialize(
        tiles.groupBy("item", "row", "column").applyInArrow(search, schema)
    )
    candidates = matches.join(
        variants.withColumn("first_id", F.get("ids", 0)), ["item", "first_id"]
    )
    top_matches = salted_join(prefixes, candidates, ["item", "rest"]).selectExpr(
        "id", "explode(best) AS other_id"
    )
    return top_matches.union(matches.selectExpr("first_id", "explode(links)"))


def _make_tile_search(min_shared: int, places: int):
    # A nested function is pickled by value, so executors do not need this package installed.
    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["asks"])
        candidates = tile.filter(pc.invert(tile["asks"]))
        entries = candidates.take(pc.list_parent_indices(candidates["ids"])).select(
            ["rest"]
        )
        entries = entries.append_column(
            "id", pc.list_flatten(candidates["ids"])
        ).sort_by("id")
        ids = entries["id"].to_numpy()
        items = pc.list_flatten(entries["rest"]).to_numpy()
        entry_idx = pc.list_parent_indices(entries["rest"]).to_numpy()[
            np.argsort(items)
        ]
        unique_items, counts = np.unique(items, return_counts=True)
        postings = dict(zip(unique_items, np.split(entry_idx, np.cumsum(counts))))
        empty = entry_idx[:0]

        rows, components = [], np.arange(len(ids))
        for query_ids, prefix in zip(
            queries["ids"].to_pylist(), queries["rest"].to_pylist()
        ):
            hits = np.concatenate(
                [empty, *(postings.get(item, empty) for item in prefix)]
            )
            overlap = np.bincount(hits, minlength=len(ids)) + 1
            matches = np.flatnonzero(overlap >= min_shared)
            if len(matches):
                order = np.argpartition(
                    matches - overlap[matches] * len(ids), min(places, len(matches)) - 1
                )
                # One edge to each component formed by earlier rows preserves connectivity.
                targets = np.full(len(ids), -1)
                targets[components[matches]] = matches
                components[targets[components] >= 0] = components[matches[0]]
                top_ids = ids[matches[order[:places]]]
                rows.append(
                    (tile["item"][0], query_ids[0], top_ids, ids[targets[targets >= 0]])
                )
        ids_type = pa.list_(pa.string())
        row_type = pa.struct(
            dict(item=pa.int64(), first_id=pa.string(), best=ids_type, links=ids_type)
        )
        return pa.Table.from_struct_array(pa.array(rows, row_type))

    return search_tile
