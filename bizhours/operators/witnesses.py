"""Find owners that share popular items, using a sparse set of witness pairs instead of all pairs."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.operators.grouping import count_by, top_per_group
from bizhours.operators.skew import salted_join
from bizhours.scratch import materialize

OWNERS_PER_BLOCK = 10_000
PAIRED_ABOVE_ITEMS = 64
_PAIRS_SCHEMA = "owner string, other_owner string"


def find_popular_item_pairs(
    owner_items: DataFrame, min_shared: int, partners: int, popular_from: int
) -> DataFrame:
    """Return (`owner`, `other_owner`) pairs that share at least `min_shared` popular items.

    `owner_items` is a materialized table of distinct (`owner`, `item`) rows. The result may contain
    duplicates. A pair is omitted only if, for every popular item that the two owners share:

    - each owner is in at least `partners` other pairs sharing that item,
    - the two are connected by pairs that share that item and have an owner meeting that count, and
    - for every other item that the two share, each owner is in a pair sharing both items.
    """
    popular_items = materialize(
        count_by(owner_items, ["item"]).filter(f"count >= {popular_from}")
    )
    if popular_items.isEmpty():
        return owner_items.sparkSession.createDataFrame([], _PAIRS_SCHEMA).filter(
            "false"
        )
    popular_rows = materialize(
        salted_join(owner_items, popular_items, ["item"], "semi")
    )

    # The tile search replicates an owner's item set per item, so large sets use a self-join instead.
    heavy_owners = materialize(
        count_by(popular_rows, ["owner"]).filter(f"count > {PAIRED_ABOVE_ITEMS}")
    )
    heavy_rows = salted_join(
        popular_rows, heavy_owners, ["owner"], "semi"
    ).withColumnRenamed("owner", "other_owner")
    heavy_pairs = count_by(
        salted_join(popular_rows, heavy_rows, ["item"]), ["owner", "other_owner"]
    )
    item_sets = materialize(
        popular_rows.join(heavy_owners, "owner", "anti")
        .groupBy("owner")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .filter(f"size(items) >= {min_shared}")
    )

    # Search only a few representatives per distinct item set, and pair its other owners with them.
    representatives = materialize(
        top_per_group(item_sets, ["items"], ["owner"], partners + 1).drop("place")
    )
    same_set_pairs = salted_join(
        item_sets, representatives.withColumnRenamed("owner", "other_owner"), ["items"]
    )
    tiles = _build_tiles(representatives).groupBy("item", "row", "column")
    return (
        tiles.applyInArrow(_make_tile_search(min_shared, partners), _PAIRS_SCHEMA)
        .union(same_set_pairs.select("owner", "other_owner"))
        .union(heavy_pairs.filter(f"count >= {min_shared}").drop("count"))
        .filter("owner != other_owner")
    )


def _build_tiles(item_sets: DataFrame) -> DataFrame:
    """Hash each item's owners into blocks and build one tile per ordered pair of blocks.

    `asks` is true for a tile's probe rows and false for its candidate rows.
    """
    exploded = item_sets.withColumn("item", F.explode("items"))
    block_counts = exploded.groupBy("item").agg(
        F.expr(f"ceil(count(*) / {OWNERS_PER_BLOCK}) AS blocks")
    )
    replicated = salted_join(exploded, block_counts, ["item"]).selectExpr(
        *exploded.columns,
        "pmod(xxhash64(owner), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    return replicated.selectExpr(
        *exploded.columns,
        "stack(2, own, other, true, other, own, false) AS (row, column, asks)",
    )


def _make_tile_search(min_shared: int, partners: int):
    # Nested so that it is pickled by value and executors do not need this package installed.
    def search_tile(tile: pa.Table) -> pa.Table:
        rows = tile.sort_by("owner").to_pylist()
        candidates = [row for row in rows if not row["asks"]]
        indices_by_item = defaultdict(list)
        for index, row in enumerate(candidates):
            for item in row["items"]:
                indices_by_item[item].append(index)
        postings = {
            item: np.array(indices) for item, indices in indices_by_item.items()
        }
        index_by_owner = {row["owner"]: index for index, row in enumerate(candidates)}

        pairs, components = [], np.arange(len(candidates))
        for row in (row for row in rows if row["asks"] and candidates):
            probe_postings = [
                postings[item] for item in row["items"] if item in postings
            ]
            is_match = (
                np.bincount(np.concatenate(probe_postings), minlength=len(candidates))
                >= min_shared
            )
            if row["owner"] in index_by_owner:
                is_match[index_by_owner[row["owner"]]] = False
            matches = np.flatnonzero(is_match)
            selected = set(matches[:partners])
            if len(matches) > partners:
                for indices in probe_postings:
                    selected.update(indices[is_match[indices]][:1])
                # One edge to each component formed by earlier rows preserves connectivity.
                match_by_component = np.full(len(candidates), -1)
                match_by_component[components[matches]] = matches
                components[match_by_component[components] >= 0] = components[matches[0]]
                selected.update(match_by_component[match_by_component >= 0])
            pairs += [(row["owner"], candidates[index]["owner"]) for index in selected]
        pair_type = pa.struct(dict(owner=pa.string(), other_owner=pa.string()))
        return pa.Table.from_struct_array(pa.array(pairs, pair_type))

    return search_tile
