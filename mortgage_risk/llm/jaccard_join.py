"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus and keep each document's shared shingles, rarest first.
   Documents with too few cannot match. Identical sets are deduplicated under their lowest id.
2. Apply prefix filtering: similar sets must have a common shingle in their prefixes. The posting
   lists of those shingles are grouped into cells, and large cells are partitioned into slices of
   bounded size and pair count.
3. Run a T-occurrence search (DivideSkip) in each slice to find sets with the required overlap.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from mortgage_risk.llm.arrays import chunk_bounds, lengths_to_offsets, parent_indices
from mortgage_risk.llm.divide_skip import InvertedIndex
from mortgage_risk.llm.exchange import BLOCK_BYTES, DocumentBlocks, KeyBatch
from mortgage_risk.llm.words import hash_words, span_hashes
from mortgage_risk.operators.connections import find_connected_components
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    select_columns,
    aggregate_by,
    first_row_per_key,
)
from mortgage_risk.sources.scratch import materialize

_PROFILE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, shared array<bigint>"
)
# About one in this many sets is replicated to a second slice of its cell to connect the slices.
_BRIDGE_SAMPLE_INTERVAL = 8


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text."""
    words = hash_words(pc.ascii_lower(texts))
    widths = words.lengths.clip(1, width)
    starts, shingles_per_text = words.windows(widths)
    hashes = span_hashes(words.hashes, starts, np.repeat(widths, shingles_per_text))
    for start, stop in pairwise(lengths_to_offsets(shingles_per_text).tolist()):
        hashes[start:stop].sort()
    text_indices = parent_indices(shingles_per_text)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def _shingle_keys(texts: pa.Array, width: int) -> KeyBatch:
    """Extract a block's shingle keys in chunks, as hashing needs many times the text's memory."""
    chunks = [texts[start:stop] for start, stop in chunk_bounds(texts)] or [texts]
    hashes, shingles_per_text = map(
        np.concatenate, zip(*(_hash_shingles(chunk, width) for chunk in chunks))
    )
    return KeyBatch(hashes, hashes, shingles_per_text)


def _profiles(
    block: pa.Table, keys: KeyBatch, counts: np.ndarray, percent: int
) -> pa.Table:
    """Build a shingle profile for each document in a block.

    Only match candidates get a fingerprint, and only the lowest id per fingerprint stores the
    shared shingles.
    """
    sizes = keys.per_text
    offsets = lengths_to_offsets(keys.per_text)
    shared_sizes = np.bincount(parent_indices(sizes)[counts > 1], minlength=len(block))
    candidates = np.flatnonzero((sizes > 0) & (100 * shared_sizes >= percent * sizes))
    fingerprints = [None] * len(block)
    shared = [None] * len(block)
    seen = set()
    for row in candidates[np.argsort(block["doc_id"].to_numpy()[candidates])]:
        doc_slice = slice(offsets[row], offsets[row + 1])
        fingerprints[row] = xxhash.xxh3_128_digest(keys.values[doc_slice].tobytes())
        if fingerprints[row] not in seen:
            seen.add(fingerprints[row])
            rarest_first = np.argsort(counts[doc_slice], kind="stable")[
                -shared_sizes[row] :
            ]
            shared[row] = keys.values[doc_slice][rarest_first].view(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _build_inverted_index(
    sets: pa.Table,
) -> tuple[np.ndarray, np.ndarray, InvertedIndex]:
    sets = sets.sort_by("set_id")
    shared = sets["shared"].combine_chunks()
    sizes = sets["n_shingles"].to_numpy()
    index = InvertedIndex(
        shared.flatten().to_numpy(), shared.value_lengths().to_numpy(), sizes
    )
    return sets["set_id"].to_numpy(), sizes, index


def _spanning_edges(sets: pa.Table, percent: int) -> pa.Table:
    """Return an edge from each non-root set to the lowest id in its component within this tile."""
    ids, _, index = _build_inverted_index(sets)
    roots = ids[index.groups(percent)]
    return pa.table({"high": ids[roots < ids], "low": roots[roots < ids]})


def _links(sets: pa.Table, percent: int) -> pa.Table:
    """Return all pairs in this tile that meet the similarity threshold."""
    ids, sizes, index = _build_inverted_index(sets)
    results = [
        index.search(query, ids > ids[query], percent) for query in range(len(ids))
    ]
    low = parent_indices(np.array([len(matches) for matches, _ in results]))
    high, overlap = map(np.concatenate, zip(*results))
    similarity = overlap / (sizes[low] + sizes[high] - overlap)
    return pa.table({"low": ids[low], "high": ids[high], "similarity": similarity})


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, select_columns(roots, set_id="high", root="low"), ["set_id"]
    )
    return derive_columns(joined, component_id="coalesce(root, set_id)").drop("root")


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Reads ``doc_id`` and ``text``. A shingle is ``width`` consecutive words, split on ASCII
    whitespace with A-Z lowercased; a shorter text forms a single shingle. Null or wordless texts
    have no shingles and never match. Rows with a null id are dropped, and duplicate rows are
    preserved. Different texts with the same id are separate sets; sets with the same lowest id
    share a ``set_id`` and therefore a component. Texts, posting lists and groups are never
    truncated: ``slice_shingles`` and ``block_bytes`` only limit the data held per task, and
    ``slice_sets`` limits the pairs a task may have to compare.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        slice_shingles: int = 500_000,
        block_bytes: int = BLOCK_BYTES,
        slice_sets: int = 512,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")
        self._percent = percent
        self._slice_shingles = slice_shingles
        self._slice_sets = slice_sets
        extract_keys = partial(_shingle_keys, width=width)
        blocks = DocumentBlocks.of(
            docs.filter("doc_id IS NOT NULL"), extract_keys, block_bytes
        )
        # 32-bit keys are enough: collisions inflate counts, which adds work but never drops a match.
        profiles = blocks.counted(
            partial(_profiles, percent=percent), _PROFILE_SCHEMA, np.int32
        )
        self._profiles = materialize(profiles)
        sets = first_row_per_key(
            self._profiles.filter("shared IS NOT NULL"), ["fingerprint"], "doc_id"
        )
        self._sets = materialize(sets.withColumnRenamed("doc_id", "set_id"))
        self._members = materialize(self._with_slices(self._cell_members(), "slices"))

    def _cell_members(self) -> DataFrame:
        """Return ``cell``, ``set_id`` and ``weight`` rows such that similar sets share a cell.

        The first common shingle of a similar pair lies in the larger set's probing prefix
        (``reach``) and in the other set's shorter indexing prefix (``core``). Posting lists with
        the same lowest set id are merged into one cell, so a set is replicated to few cells even
        if it appears in many lists.
        """
        percent = self._percent
        prefixes = derive_columns(
            self._sets,
            weight="size(shared)",
            reach=f"weight + 1 - (n_shingles * {percent} + 99) DIV 100",
            core=f"weight + 1 - (n_shingles * {2 * percent} + {99 + percent}) DIV {100 + percent}",
        )
        postings = prefixes.selectExpr(
            "set_id",
            "weight",
            "core",
            "posexplode(slice(shared, 1, reach)) AS (place, shingle)",
        )
        shingle_cells = aggregate_by(
            postings,
            ["shingle"],
            cell="min(set_id)",
            useful="count(*) > 1 AND any(place < core)",
        )
        cell_postings = join_lookup(
            postings, shingle_cells.filter("useful"), ["shingle"], "inner"
        )
        return aggregate_by(cell_postings, ["cell", "set_id"], weight="max(weight)")

    def _slice_counts(self, members: DataFrame, output_col: str) -> DataFrame:
        min_slices = f"greatest(sum(weight) / {self._slice_shingles}, count(*) / {self._slice_sets})"
        return aggregate_by(
            members, ["cell"], **{output_col: f"least(count(*), ceil({min_slices}))"}
        )

    def _with_slices(self, members: DataFrame, output_col: str) -> DataFrame:
        members = materialize(members)
        return join_lookup(
            members, self._slice_counts(members, output_col), ["cell"], "inner"
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles so each ``seeking`` member is compared with all other members of its cell."""
        band_counts = self._slice_counts(members.filter("seeking"), "bands")
        bucketed = derive_columns(
            join_lookup(members, band_counts, ["cell"], "inner"),
            band="pmod(xxhash64(set_id), bands)",
            slice="pmod(xxhash64(set_id), slices)",
        )
        target_tiles = "sequence(slice, bands * slices - 1, slices)"
        query_tiles = (
            "IF(seeking, sequence(band * slices, (band + 1) * slices - 1), array())"
        )
        return derive_columns(
            bucketed, tiles=f"array_union({target_tiles}, {query_tiles})"
        )

    def _search(
        self, members: DataFrame, search_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Replicate each member's set to its ``tiles`` and apply ``search_fn`` to each tile."""
        percent = self._percent

        def search_tile(sets: pa.Table) -> pa.Table:
            return search_fn(sets, percent)

        member_sets = members.select("cell", "set_id", "tiles").join(
            self._sets, "set_id"
        )
        tiled = select_columns(
            member_sets, "cell", "set_id", "n_shingles", "shared", tile="explode(tiles)"
        )
        return tiled.groupBy("cell", "tile").applyInArrow(search_tile, schema)

    def _edges(self, members: DataFrame) -> DataFrame:
        return self._search(
            members, _spanning_edges, "high bigint, low bigint"
        ).distinct()

    def _roots(self) -> DataFrame:
        """Return an edge from each linked set (``high``) to its component's lowest id (``low``).

        The first pass searches each slice independently, which connects most of a large cluster
        of near-duplicates. Only sets left outside their cell's largest component are compared
        with the other slices, so the cost is linear rather than quadratic in the cluster size.
        """
        primary_slice = "pmod(xxhash64(set_id), slices)"
        bridge_slice = (
            f"pmod(xxhash64(set_id, cell), slices * {_BRIDGE_SAMPLE_INTERVAL})"
        )
        tiles = f"array_distinct(array({primary_slice}, IF({bridge_slice} < slices, {bridge_slice}, {primary_slice})))"
        roots = find_connected_components(
            materialize(self._edges(derive_columns(self._members, tiles=tiles)))
        )

        multi_slice_members = self._members.filter("slices > 1")
        if multi_slice_members.isEmpty():
            return roots
        labelled = materialize(_with_components(multi_slice_members, roots))
        component_sizes = aggregate_by(
            labelled, ["cell", "component_id"], size="count(*)"
        )
        largest_components = aggregate_by(
            component_sizes,
            ["cell"],
            bulk="max(struct(size, component_id)).component_id",
        )
        flagged = derive_columns(
            join_lookup(labelled, largest_components, ["cell"]),
            seeking="component_id <> bulk",
        )
        edges = materialize(self._edges(self._tiles(materialize(flagged))))
        return (
            roots if edges.isEmpty() else find_connected_components(roots.union(edges))
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id`` (lowest id with that set) per document."""
        profiles = self._profiles.drop("shared")
        set_ids = self._sets.select("fingerprint", "set_id")
        candidates = join_lookup(profiles, set_ids, ["fingerprint"], "inner")
        singletons = derive_columns(
            profiles.filter("fingerprint IS NULL"), set_id="doc_id"
        )
        return candidates.unionByName(singletons).drop("fingerprint")

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets: ids ``low`` and ``high``, and ``similarity``.

        Near-duplicates are all linked pairwise, so use ``components`` to deduplicate.
        """
        tiles = self._tiles(derive_columns(self._members, seeking="TRUE"))
        return self._search(
            tiles, _links, "low bigint, high bigint, similarity double"
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``membership`` with ``component_id``, the lowest id in the connected component."""
        labelled = _with_components(self.membership(), self._roots())
        return labelled.select("doc_id", "n_shingles", "component_id", "set_id")
