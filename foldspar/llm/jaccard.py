"""Exact Jaccard similarity self-join on word shingles, using parity sketches for candidate generation.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Each set is sketched once per size band. A similar set's sketch differs in at most ``slack`` blocks, so by the
   pigeonhole principle the two match in at least one of any ``slack + 1`` blocks. Block frequencies are counted over
   the corpus, and each sketch joins on its rarest blocks (prefix filtering). A sketch with more than ``slack`` unique
   blocks cannot have a match, which prunes most documents without shuffling their shingles.
3. Similar sets match in many blocks. To compare them once instead of once per block, every block is assigned to a
   cell, identified by a nearby set, its centre. Sets that share a block therefore share a cell.
4. Each cell is split into tiles of bounded size, where pairs are filtered by Hamming distance and verified exactly.

Nothing is capped or sampled, and no step has false negatives. Shingles and sketches are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from foldspar.functions.columns import ColumnLike, fill_null
from foldspar.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    slice_text_batches,
)
from foldspar.llm.components import connected_components
from foldspar.llm.frames import (
    select_id_and_text,
    keep_ids,
    column_type_ddl,
    with_group_aggregates,
)
from foldspar.llm.parity_sketches import Tile, block_keys, plan_sketches
from foldspar.llm.words import shingle_sets
from foldspar.operators.joins import join_lookup
from foldspar.sources.storage import checkpoint

CHUNK_SHINGLES = 1 << 17
# Each set counts as at least 1 / _SETS_PER_CHUNK of a chunk, which bounds a tile's set count as well as its size.
_SETS_PER_CHUNK = 256
_TILE_KEY = ["cell", "first_chunk", "second_chunk"]


class _Sketcher(NamedTuple):
    """Runs the three passes over the texts. Recomputing shingles is cheaper than storing or shuffling them."""

    shingle_words: int
    threshold: Fraction

    def _slices(self, batches: Batches, with_keys: bool) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], self.shingle_words)
            digests = [blake2b(hashes, digest_size=16).digest() for hashes in sets]
            specs = [plan_sketches(len(hashes), self.threshold) for hashes in sets]
            row_indices = [i for i, row_specs in enumerate(specs) for _ in row_specs]
            flat_specs = [spec for row_specs in specs for spec in row_specs]
            bands, _, slacks = np.array(flat_specs, np.int64).reshape(-1, 3).T
            fields = {
                "sketch": np.frombuffer(b"".join(digests), np.int64)[::2][row_indices]
                ^ bands,
                "slack": slacks,
            }
            if with_keys:
                fields["keys"] = to_list_array(
                    *block_keys([sets[i] for i in row_indices], flat_specs)
                )
            yield {
                "id": batch["id"],
                "digest": digests,
                "n_shingles": [len(hashes) for hashes in sets],
                "shingles": [hashes.tobytes() for hashes in sets],
                "sketches": to_list_array(
                    pa.record_batch(fields).to_struct_array(),
                    lengths_to_offsets([*map(len, specs)]),
                ),
            }

    def describe(self, docs: DataFrame) -> DataFrame:
        """Return the digest and size of each row's shingle set, and the id and slack of each of its sketches."""
        ddl = "digest binary, n_shingles long, sketches array<struct<sketch: long, slack: long>>"
        return map_batches(
            docs,
            lambda batches: self._slices(batches, False),
            f"id {column_type_ddl(docs, 'id')}, {ddl}",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return one row per block, with its join ``key`` and ``sketch`` id."""

        def flatten(batches: Batches) -> Iterator[dict]:
            for columns in self._slices(batches, True):
                sketches = columns["sketches"].flatten()
                keys = sketches.field("keys")
                yield {
                    "key": keys.flatten(),
                    "sketch": sketches.field("sketch").take(
                        keys.value_parent_indices()
                    ),
                }

        return map_batches(docs, flatten, "key long, sketch long")

    def contents(self, docs: DataFrame) -> DataFrame:
        """Return each row's shingles and block keys."""
        ddl = "digest binary, shingles binary, sketches array<struct<sketch: long, slack: long, keys: array<long>>>"
        return map_batches(docs, lambda batches: self._slices(batches, True), ddl)


def _count_sketch_blocks(blocks: DataFrame) -> DataFrame:
    """Count shared and unique blocks with a single shuffle of the block rows.

    A row with a ``key`` is a block shared by ``n`` documents, with the smallest ``sketch`` id that contains it. A row
    with a null ``key`` gives the number ``n`` of blocks unique to that ``sketch``.
    """
    key_stats = blocks.groupBy("key").agg(
        count("*").alias("n"),
        F.min("sketch").alias("sketch"),
        F.max("sketch").alias("last_sketch"),
    )
    is_unique = col("sketch") == col("last_sketch")
    grouped = key_stats.groupBy(when(~is_unique, col("key")).alias("key"), "sketch")
    return grouped.agg(F.sum(when(is_unique, 1).otherwise(col("n"))).alias("n"))


def _candidates(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Return the sets that may have a match, with the number of shared blocks each sketch must join on.

    ``node`` is a unique id per set, ordered so that sets with the lowest share of unique blocks come first.
    """
    sketches = members.where("id = representative").select(
        "id", "digest", "n_shingles", inline("sketches")
    )
    with_counts = sketches.distinct().join(
        block_counts.where("key IS NULL"), "sketch", "left"
    )
    candidates = with_counts.withColumn(
        "n_joining", col("slack") + 1 - fill_null("n", 0)
    ).where("n_joining > 0")
    sets = candidates.groupBy("digest", "id", "n_shingles").agg(
        map_from_entries(collect_list(struct("sketch", "n_joining"))).alias(
            "n_joining"
        ),
        F.min(floor(100 * fill_null("n", 0) / (col("slack") + 1))).alias("own_percent"),
    )
    return sets.withColumn(
        "node", shiftleft("own_percent", 56) + monotonically_increasing_id()
    )


def _assign_candidate_cells(sets: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Return ``cell``, ``node`` and ``n_shingles`` rows such that any two similar sets share at least one cell."""
    sketches = sets.select(
        "node", "n_joining", posexplode("sketches").alias("place", "own")
    )
    sketches = sketches.withColumn(
        "n_joining", try_element_at("n_joining", col("own.sketch"))
    )
    blocks = sketches.where("n_joining > 0").select(
        "node", "place", "n_joining", explode("own.keys").alias("key")
    )
    # Both join sides are plain shuffles, which lets Spark split the skewed partition of a very common block.
    shared_blocks = blocks.join(
        block_counts.where("key IS NOT NULL").hint("merge"), "key"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("node", "place").orderBy("n", "sketch", "key")
    )
    prefix_blocks = shared_blocks.withColumn("rarity", rarity_rank).where(
        "rarity <= n_joining"
    )

    # Bucket blocks by their smallest sketch id. A bucket's hub is the smallest node that joins on one of its blocks,
    # and its cell is the smallest hub of any node attached to that hub.
    buckets = checkpoint(prefix_blocks.select("node", "sketch").distinct())
    hubs = with_group_aggregates(
        buckets, ["sketch"], "node", {"hub": (F.min, "node"), "n_sets": (F.sum, lit(1))}
    )
    hubs = checkpoint(
        hubs.where("n_sets > 1").groupBy("node").agg(collect_set("hub").alias("hubs"))
    )
    hubs = hubs.select(
        "node", array_min("hubs").alias("first_hub"), explode("hubs").alias("hub")
    )
    cells = with_group_aggregates(
        hubs, ["hub"], "node", {"cell": (F.min, "first_hub")}
    ).select("cell", "node")
    return cells.join(sets.select("node", "n_shingles"), "node").distinct()


def _load_tile(
    table: pa.Table, threshold: Fraction
) -> tuple[pa.Table, Tile, np.ndarray]:
    """Return a tile's rows sorted by id, its ``Tile`` and a side label for each row.

    Only rows on different sides are compared: cross-chunk pairs for two chunks, or all pairs for a single chunk.
    """
    table = table.sort_by([("id", "ascending"), ("node", "ascending")])
    tile = Tile(
        [np.frombuffer(hashes, np.uint64) for hashes in table["shingles"].to_pylist()],
        threshold,
    )
    is_single_chunk = table["first_chunk"][0] == table["second_chunk"][0]
    return table, tile, table["node" if is_single_chunk else "chunk"].to_numpy()


class JaccardJoin(NamedTuple):
    """A similarity join with precomputed candidates. Each method verifies only the pairs its result needs."""

    members: DataFrame
    sets: DataFrame
    cells: DataFrame
    id_column: str
    threshold: Fraction
    chunk_shingles: int

    def membership(self) -> DataFrame:
        """Return each input row's id, ``n_shingles`` and ``representative``, the smallest id with the same set."""
        return self.members.select(
            col("id").alias(self.id_column), "n_shingles", "representative"
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives, as ``first_id`` < ``second_id`` and their ``similarity``."""
        return (
            self._similar_sets()
            .drop("first_node", "second_node")
            .where("first_id != second_id")
            .distinct()
        )

    def link_counts(self) -> DataFrame:
        """Return each input row's id and ``n_links``, the number of other rows with an identical or similar set.

        Exact duplicates are counted without generating pairs: each similar set contributes its row count.
        """
        can_link = expr("n_shingles > 0 AND id IS NOT NULL")
        row_counts = (
            self.members.where(can_link)
            .groupBy("digest")
            .agg(count("*").alias("n_rows"))
        )
        nodes = self.sets.select("node", "digest")
        pairs = self._similar_sets().select("first_node", "second_node").distinct()
        edges = checkpoint(
            pairs.selectExpr(
                "stack(2, first_node, second_node, second_node, first_node) AS (own, node)"
            )
        )
        matches = join_lookup(
            edges, nodes.join(row_counts, "digest").drop("digest"), ["node"]
        )
        match_counts = (
            matches.groupBy(col("own").alias("node"))
            .agg(F.sum("n_rows").alias("n_rows"))
            .join(nodes, "node")
        )
        totals = (
            row_counts.unionByName(match_counts.drop("node"))
            .groupBy("digest")
            .agg((F.sum("n_rows") - 1).alias("n_links"))
        )
        with_totals = join_lookup(
            self.members.select("id", "n_shingles", "digest"), totals, ["digest"]
        )
        n_links = when(can_link, col("n_links")).otherwise(0)
        return with_totals.select(
            col("id").alias(self.id_column), n_links.alias("n_links")
        )

    def components(self) -> DataFrame:
        """Return each input row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Already connected pairs are skipped, and each tile emits only a spanning forest. The first pass compares
        each chunk of a cell with itself and with the cell's centre, which resolves a cluster of near-duplicates in
        linear time. Only sets not yet connected to the centre are compared with other chunks in the second pass.
        """
        chunked = with_group_aggregates(
            self.cells, ["cell"], "node", {"load": (F.sum, self._weight())}
        )
        chunked = chunked.drop("n_shingles").withColumn(
            "chunk", pmod(xxhash64("node"), self._chunks("load"))
        )
        with_centres = chunked.withColumn(
            "node", explode(array("node", "cell"))
        ).distinct()
        diagonal_tiles = with_centres.withColumns(
            {"first_chunk": col("chunk"), "second_chunk": col("chunk")}
        )
        first_pass = checkpoint(
            self._connect(diagonal_tiles.withColumn("group", col("node")))
        )

        split_cells = (
            first_pass.where(col("load") > self.chunk_shingles)
            .drop("id", "root_id")
            .distinct()
        )
        second_pass = self._connect(
            self._tiles(split_cells.withColumn("is_settled", expr("group = cell")))
        )
        duplicate_edges = self.members.select("id", "representative")
        labels = connected_components(
            first_pass.union(second_pass).select("id", "root_id").union(duplicate_edges)
        )
        return self.members.join(labels, col("id") == col("node"), "left").select(
            col("id").alias(self.id_column),
            "n_shingles",
            coalesce("component", "id").alias("component_id"),
        )

    def _similar_sets(self) -> DataFrame:
        """Return the ids and nodes of all similar pairs of distinct sets, once per cell that contains both."""
        threshold = self.threshold
        id_type = column_type_ddl(self.members, "id")

        def find_similar_pairs(table: pa.Table) -> pa.Table:
            table, tile, sides = _load_tile(table, threshold)
            left, right, similarities = np.array([*tile.links(sides)]).reshape(-1, 3).T
            endpoints = [
                table[name].take(indices.astype(int))
                for name in ("id", "node")
                for indices in (left, right)
            ]
            return pa.table(
                [*endpoints, similarities],
                ["first_id", "second_id", "first_node", "second_node", "similarity"],
            )

        tiles = self._with_sets(
            self._tiles(self.cells.withColumn("is_settled", lit(False)))
        )
        ddl = f"first_id {id_type}, second_id {id_type}, first_node long, second_node long, similarity double"
        return tiles.groupBy(_TILE_KEY).applyInArrow(find_similar_pairs, ddl)

    def _weight(self) -> Column:
        return greatest("n_shingles", lit(self.chunk_shingles // _SETS_PER_CHUNK))

    def _chunks(self, weight_column: str) -> Column:
        return ceil(col(weight_column) / self.chunk_shingles)

    def _with_sets(self, tiles: DataFrame) -> DataFrame:
        return tiles.drop("n_shingles").join(
            self.sets.select("node", "id", "n_shingles", "shingles"), "node"
        )

    def _tiles(self, cells: DataFrame) -> DataFrame:
        """Hash-partition each cell into chunks and build a tile per chunk pair, unless both have ``is_settled`` set."""
        load_aggs = {
            "open_load": (F.sum, when(col("is_settled"), 0).otherwise(self._weight())),
            "settled_load": (
                F.sum,
                when(col("is_settled"), self._weight()).otherwise(0),
            ),
        }
        with_loads = with_group_aggregates(cells, ["cell"], "node", load_aggs).where(
            "open_load > 0"
        )
        n_pending = self._chunks("open_load")
        n_settled = self._chunks("settled_load")
        node_hash = xxhash64("node")
        chunk = when(
            col("is_settled"), n_pending + pmod(node_hash, n_settled)
        ).otherwise(pmod(node_hash, n_pending))
        n_tiles = when(col("is_settled"), n_pending).otherwise(n_pending + n_settled)
        replicated = with_loads.withColumn("chunk", chunk).withColumn(
            "partner", explode(sequence(lit(0), n_tiles - 1))
        )
        return replicated.withColumns(
            {
                "first_chunk": least("chunk", "partner"),
                "second_chunk": greatest("chunk", "partner"),
            }
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        """Merge linked groups within each tile. A group's label is one of its nodes, the cell's centre if present."""
        threshold = self.threshold
        id_type = column_type_ddl(self.members, "id")

        def merge_groups(table: pa.Table) -> pa.Table:
            table, tile, sides = _load_tile(table, threshold)
            nodes = table["node"].to_numpy()
            centre = table["cell"][0].as_py()
            groups = tile.connect(sides, pd.factorize(table["group"].to_numpy())[0])
            _, first_indices, inverse = np.unique(
                groups, return_index=True, return_inverse=True
            )
            roots = first_indices[inverse]
            labels = np.where(
                np.isin(groups, groups[nodes == centre]), centre, nodes[roots]
            )
            passthrough = {
                name: table[name]
                for name in ("cell", "node", "n_shingles", "load", "id")
            }
            return pa.table(
                {**passthrough, "group": labels, "root_id": table["id"].take(roots)}
            )

        ddl = f"cell long, node long, n_shingles long, load long, id {id_type}, group long, root_id {id_type}"
        return self._with_sets(tiles).groupBy(_TILE_KEY).applyInArrow(merge_groups, ddl)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    id_column: str = "doc_id",
    text: ColumnLike = "text",
    chunk_shingles: int = CHUNK_SHINGLES,
) -> JaccardJoin:
    """Self-join documents whose shingle sets have a Jaccard similarity of at least ``min_similarity``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` forms a
    single shingle. Null or blank text has no shingles and never matches; rows with a null id never match either. Rows
    that share an id are treated as one document, which can match on any of its texts. Other columns are ignored, and
    empty input gives empty results. ``chunk_shingles`` controls task size and does not affect the result.
    """
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_similarity above 0 and at most 1"
        )
    sketcher = _Sketcher(
        shingle_words, Fraction(min_similarity).limit_denominator(10**6)
    )
    texts = select_id_and_text(docs, id_column, text)
    set_metadata = checkpoint(sketcher.describe(texts))
    members = with_group_aggregates(
        set_metadata, ["digest"], "id", {"representative": (F.min, "id")}
    )
    representative = expr("IF(n_shingles > 0 AND id IS NOT NULL, representative, id)")
    members = checkpoint(members.withColumn("representative", representative))

    block_counts = checkpoint(_count_sketch_blocks(sketcher.blocks(texts)))
    candidates = checkpoint(_candidates(members, block_counts))
    contents = sketcher.contents(
        keep_ids(texts, "id", candidates.select("id"))
    ).dropDuplicates(["digest"])
    sets = checkpoint(contents.join(candidates, "digest"))
    return JaccardJoin(
        members,
        sets,
        checkpoint(_assign_candidate_cells(sets, block_counts)),
        id_column,
        sketcher.threshold,
        chunk_shingles,
    )
