"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

When shingles are globally ordered by ascending frequency, two similar sets must share a shingle in their prefixes.
Documents with the same prefix and size are equivalent under this filter (Bouros et al., Spatio-Textual Similarity
Joins, 2012), so it runs on pairs of groups, which are then expanded to their members and verified.

A thousand near-duplicates produce half a million edges, but a thousand are enough to connect them. Each group is
therefore first compared with one centre group per shingle, and later candidate pairs only span different components.
When all edges are needed, the distinct sets within each component are then compared pairwise in tiles.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from starloom.llm.arrays import (
    run_start_mask,
    hash_columns,
    factorize,
    concat_ranges,
    run_starts,
)
from starloom.llm.corpus import store, select_texts, deduplicate_documents
from starloom.llm.packed import (
    GatheredArrays,
    scatter,
    hash_bucket,
    map_groups,
    map_rows,
)
from starloom.llm.word_blocks import (
    BLOCK_BYTES,
    Block,
    estimate_group_count,
    build_word_blocks,
)
from starloom.operators.components import connected_components
from starloom.operators.joins import skew_join
from starloom.storage.scratch import release

_PROFILES = """doc_id bigint, n_shingles bigint, group_key binary, set_key binary, n_unique bigint,
    prefix array<bigint>, shingles array<bigint>"""
# Hash bits kept for counting, beyond those needed to index all shingles. A collision can only overestimate a count.
_SPARE_BITS = 8
# Approximate number of sets per tile. To find all edges, each task compares one pair of tiles from a component.
_TILE_SETS = 256


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents into connected components, linking those with shingle Jaccard similarity >= ``threshold``.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. A shingle set holds the 64-bit hashes of all
    sequences of ``shingle_words`` consecutive words; a shorter text is one shingle. A text that is null or has no
    words has an empty set and matches nothing. ``block_bytes`` only affects how the work is partitioned.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.
    ``count_links`` adds ``n_links``, the number of other documents it matches directly, including exact duplicates.
    Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other columns are ignored.
    Empty input gives an empty result.
    """
    min_jaccard, profiles, copies, components = _similarity_join(
        docs, shingle_words, threshold, block_bytes
    )
    clusters = skew_join(
        copies, components.withColumnRenamed("node", "set_id"), ["set_id"], "left"
    )
    columns = [coalesce("root", "set_id", "doc_id").alias("component_id")]
    intermediates = [profiles, copies, components]
    if count_links:
        duplicate_counts = copies.groupBy("set_id").agg(
            (count("*") - 1).alias("n_links")
        )
        neighbour_counts = _find_neighbours(
            profiles, copies, components, min_jaccard
        ).select("set_id", "n_links")
        counts = store(
            duplicate_counts.union(neighbour_counts)
            .groupBy("set_id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        clusters = skew_join(clusters, counts, ["set_id"])
        columns.append(coalesce("n_links", lit(0)).alias("n_links"))
        intermediates.append(counts)
    sizes = profiles.select("doc_id", "n_shingles")
    result = store(
        sizes.join(clusters, "doc_id", "left").select("doc_id", "n_shingles", *columns)
    )
    release(*intermediates)
    return result


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the edges that ``cluster_near_duplicates`` clusters on, each as a ``doc_id`` and a smaller ``other_id``.

    Documents with identical shingle sets are represented by the one with the smallest id. The others are paired only
    with that representative and flagged ``is_copy``.
    """
    min_jaccard, profiles, copies, components = _similarity_join(
        docs, shingle_words, threshold, BLOCK_BYTES
    )
    identical = copies.selectExpr("doc_id", "set_id AS other_id", "true AS is_copy")
    similar = _find_neighbours(profiles, copies, components, min_jaccard).select(
        "set_id", explode("others"), lit(False)
    )
    edges = store(identical.union(similar).filter("other_id < doc_id"))
    release(profiles, copies, components)
    return edges


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_near_duplicates`` cluster, with all its columns."""
    canonical_ids = (
        cluster_near_duplicates(docs, shingle_words, threshold)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return deduplicate_documents(docs).join(canonical_ids, "doc_id", "left_semi")


def _similarity_join(
    docs: DataFrame, shingle_words: int, threshold: float, block_bytes: int
) -> tuple[Fraction, DataFrame, DataFrame, DataFrame]:
    """Return the threshold as a fraction and the materialized profiles, document-to-set mapping and set components."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    profiles = _build_profiles(
        select_texts(docs), shingle_words, min_jaccard, block_bytes
    )
    sets, copies = _deduplicate_sets(profiles)
    components = _cluster_sets(sets, _select_shingle_sets(profiles), min_jaccard)
    release(sets)
    return min_jaccard, profiles, copies, components


def _select_shingle_sets(profiles: DataFrame) -> DataFrame:
    return profiles.selectExpr("doc_id AS set_id", "n_shingles", "shingles")


def _build_profiles(
    texts: DataFrame, shingle_words: int, least: Fraction, block_bytes: int
) -> DataFrame:
    """Order shingles by document frequency, then materialize each document's set size and prefix."""
    blocks = build_word_blocks(texts.withColumn("is_marked", lit(False)), block_bytes)
    group_size = max(block_bytes // 4, 1)
    n_groups = estimate_group_count(blocks, group_size)
    unused_bits = max(64 - (n_groups * group_size).bit_length() - _SPARE_BITS, 0)
    block_counts = map_rows(
        blocks, partial(_count_block_shingles, shingle_words, unused_bits, n_groups)
    )
    frequencies = store(map_groups(block_counts, n_groups, _count_corpus_shingles))
    profile_block = partial(_profile_documents, shingle_words, least)
    profiles = store(
        map_groups(blocks.union(frequencies), n_groups, profile_block, _PROFILES)
    )
    release(blocks, frequencies)
    return profiles


def _shingle_sets(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, and its distinct (document, shingle) index pairs as two arrays."""
    hashes = np.append(block.words[block.codes], np.uint64(0))
    counts = np.maximum(block.lengths - shingle_words + 1, block.lengths > 0)
    starts = concat_ranges(run_starts(block.lengths), counts)
    doc_ends = np.repeat(np.cumsum(block.lengths), counts)
    shingles = hash_columns(
        *(
            hashes[np.where(starts + i < doc_ends, starts + i, -1)]
            for i in range(shingle_words)
        )
    )
    unique_indices, codes = factorize(shingles)
    pairs = np.sort(np.repeat(np.arange(len(counts)), counts) << 32 | codes)
    pairs = pairs[run_start_mask(pairs)]
    return shingles[unique_indices], pairs >> 32, pairs & 0xFFFFFFFF


def _count_block_shingles(
    shingle_words: int, unused_bits: int, groups: int, origin: int, *block: np.ndarray
) -> Iterator[pa.RecordBatch]:
    shingles, _, codes = _shingle_sets(Block(*block), shingle_words)
    keys = shingles >> unused_bits << unused_bits
    yield scatter(
        "counts",
        origin,
        hash_bucket(keys, groups),
        keys,
        np.bincount(codes).astype(np.uint32),
    )


def _count_corpus_shingles(
    group: int, counts: GatheredArrays
) -> Iterator[pa.RecordBatch]:
    """Send back each shingle's log document frequency, which is 0 only if it occurs in a single document."""
    keys, doc_counts = counts.arrays
    codes = factorize(keys)[1]
    yield counts.answer(
        "frequencies",
        group,
        (4 * np.log2(np.bincount(codes, doc_counts))).astype(np.uint8)[codes],
    )


def _profile_documents(
    shingle_words: int,
    least: Fraction,
    _: int,
    block: GatheredArrays,
    frequencies: GatheredArrays | None = None,
) -> Iterator[pa.RecordBatch]:
    """Build each document's profile. If all its prefix shingles are unique, it can't match, so only counts are set."""
    documents = Block(*block.arrays)
    shingles, doc_indices, codes = _shingle_sets(documents, shingle_words)
    log_freqs = frequencies.arrays[0][codes] if frequencies else np.zeros(0, np.uint8)
    sizes = np.bincount(doc_indices, minlength=len(documents.doc_ids))
    unique_counts = np.bincount(doc_indices[log_freqs == 0], minlength=len(sizes))
    columns = {
        name: [None] * len(sizes)
        for name in ("group_key", "set_key", "prefix", "shingles")
    }
    for i, (start, size, n_unique) in enumerate(
        zip(run_starts(sizes), sizes.tolist(), unique_counts, strict=True)
    ):
        prefix_length = size - math.ceil(least * size) + 1
        if size and n_unique < prefix_length:
            frequency_order = start + np.argsort(
                log_freqs[start : start + size], kind="stable"
            )
            ordered = shingles[codes[frequency_order]].view(np.int64)
            columns["group_key"][i] = xxhash.xxh3_128_digest(
                ordered[:prefix_length], seed=size
            )
            columns["set_key"][i] = xxhash.xxh3_128_digest(ordered)
            columns["prefix"][i], columns["shingles"][i] = (
                ordered[n_unique:prefix_length],
                ordered[n_unique:],
            )
    keys = {
        name: pa.array(columns[name], pa.binary()) for name in ("group_key", "set_key")
    }
    lists = {
        name: pa.array(columns[name], pa.list_(pa.int64()))
        for name in ("prefix", "shingles")
    }
    yield pa.record_batch(
        {
            "doc_id": documents.doc_ids,
            "n_shingles": sizes,
            **keys,
            "n_unique": unique_counts,
            **lists,
        }
    )


def _deduplicate_sets(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate sets and each document's ``set_id``.

    Each set and group is identified by its smallest ``doc_id``.
    """
    candidates = profiles.filter(isnotnull("set_key"))
    set_ids = candidates.groupBy("group_key", "set_key").agg(
        F.min("doc_id").alias("set_id")
    )
    group_ids = candidates.groupBy("group_key").agg(F.min("doc_id").alias("group_id"))
    ids = store(skew_join(set_ids, group_ids, ["group_key"]).drop("group_key"))
    copies = store(
        skew_join(candidates.select("doc_id", "set_key"), ids, ["set_key"]).select(
            "doc_id", "set_id"
        )
    )
    prefixes = candidates.drop("group_key", "set_key", "shingles").withColumnRenamed(
        "doc_id", "set_id"
    )
    sets = store(prefixes.join(ids.drop("set_key"), "set_id"))
    release(ids)
    return sets, copies


def _cluster_sets(sets: DataFrame, contents: DataFrame, least: Fraction) -> DataFrame:
    """Compute the connected components of the sets, returning each linked ``node`` with its ``root``."""
    members = sets.select("group_id", "set_id")
    postings = (
        sets.filter("set_id = group_id")
        .select(
            "group_id",
            "n_shingles",
            "n_unique",
            posexplode("prefix").alias("place", "shingle"),
        )
        .selectExpr(
            "shingle",
            "group_id",
            "n_shingles",
            "n_shingles - n_unique - place AS n_left",
        )
    )
    intra_group_pairs = members.filter("set_id <> group_id").toDF("a", "b")
    initial_edges = _verified(
        _pairs_with_centres(postings, least).union(intra_group_pairs), contents, least
    )
    components = connected_components(initial_edges)

    labelled = members.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    assignments = store(
        labelled.select(
            "group_id", coalesce("root", "set_id").alias("component"), "set_id"
        )
    )
    cross_edges = _verified(
        _pairs_across_components(postings, assignments, least), contents, least
    )
    if not cross_edges.isEmpty():
        previous = components
        components = connected_components(components.union(cross_edges))
        release(previous)
    release(initial_edges, assignments, cross_edges)
    return components


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(
        *(name if name == "shingle" else f"other_{name}" for name in rows.columns)
    )


def _meets_threshold(overlap: Column, least: Fraction) -> Column:
    """Check whether sets of size ``n_shingles`` and ``other_n_shingles`` with this overlap have Jaccard >= ``least``."""
    total_size = col("n_shingles") + col("other_n_shingles")
    return (
        overlap * (least.numerator + least.denominator) >= total_size * least.numerator
    )


def _is_candidate_pair(least: Fraction) -> Column:
    """Apply the size and positional filter: both sets need enough shingles from their first shared one onwards."""
    return _meets_threshold(F.least("n_left", "other_n_left"), least)


def _pairs_with_centres(postings: DataFrame, least: Fraction) -> DataFrame:
    """Pair each group with each prefix shingle's centre: the group where it appears earliest relative to set size."""
    sort_key = struct(
        (col("n_shingles") / col("n_left")).alias("lateness"),
        "group_id",
        "n_shingles",
        "n_left",
    )
    centres = (
        postings.groupBy("shingle")
        .agg(F.min(sort_key).alias("centre"))
        .select("shingle", "centre.*")
    )
    pairs = skew_join(postings, _with_other_prefix(centres), ["shingle"]).filter(
        _is_candidate_pair(least)
    )
    return pairs.filter("group_id <> other_group_id").selectExpr(
        "group_id AS a", "other_group_id AS b"
    )


def _pairs_across_components(
    postings: DataFrame, assignments: DataFrame, least: Fraction
) -> DataFrame:
    """Return all candidate pairs of sets that are not yet in the same component.

    The smaller set of a pair probes for the other, using only shingles early enough to match a set of its own size.
    A shingle's largest component probes only the other components. This avoids enumerating all pairs among many
    near-duplicates, or among many documents that only share a template.
    """
    keys = ["group_id", "component"]
    entries = store(postings.join(assignments.select(*keys).distinct(), "group_id"))
    sizes = entries.groupBy("shingle", "component").count()
    stats = sizes.groupBy("shingle").agg(
        count("*").alias("n"), F.max(struct("count", "component")).alias("top")
    )
    shared_shingles = store(
        stats.filter("n > 1").select("shingle", col("top.component").alias("largest"))
    )
    in_largest = col("component") == col("largest")
    candidates = store(
        skew_join(entries, shared_shingles, ["shingle"]).withColumn(
            "in_largest", in_largest
        )
    )
    probe_targets = expr("explode(if(in_largest, array(false), array(false, true)))")
    probes = candidates.withColumn("other_n_shingles", col("n_shingles")).filter(
        _meets_threshold(col("n_left"), least)
    )
    probes = probes.drop("other_n_shingles").withColumn(
        "other_in_largest", probe_targets
    )
    group_pairs = store(
        skew_join(
            probes, _with_other_prefix(candidates), ["shingle", "other_in_largest"]
        )
        .filter("component <> other_component AND n_shingles <= other_n_shingles")
        .filter(_is_candidate_pair(least))
        .select(*keys, *(f"other_{name}" for name in keys))
        .distinct()
    )
    set_pairs = skew_join(
        skew_join(group_pairs, assignments, keys),
        _with_other_prefix(assignments),
        [f"other_{name}" for name in keys],
    )
    release(entries, shared_shingles, candidates)
    return set_pairs.selectExpr("set_id AS a", "other_set_id AS b")


def _verified(pairs: DataFrame, contents: DataFrame, least: Fraction) -> DataFrame:
    """Materialize the pairs (``a``, ``b``) that meet the Jaccard threshold. A single join fetches both shingle sets."""
    distinct_pairs = pairs.selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    ).distinct()
    endpoints = store(distinct_pairs.withColumn("set_id", explode(array("a", "b"))))
    with_shingles = skew_join(
        endpoints, contents.filter(isnotnull("shingles")), ["set_id"]
    )
    set_pairs = with_shingles.groupBy("a", "b").agg(
        collect_list(struct("n_shingles", "shingles")).alias("sets")
    )
    with_sizes = set_pairs.selectExpr(
        "*",
        "sets[0].n_shingles AS n_shingles",
        "sets[1].n_shingles AS other_n_shingles",
    )
    overlap = expr("bigint(size(array_intersect(sets[0].shingles, sets[1].shingles)))")
    edges = store(with_sizes.filter(_meets_threshold(overlap, least)).select("a", "b"))
    release(endpoints)
    return edges


def _find_neighbours(
    profiles: DataFrame, copies: DataFrame, components: DataFrame, least: Fraction
) -> DataFrame:
    """Return the matching sets (``others``) and their document count (``n_links``) per set and component tile."""
    tiles = components.groupBy("root").agg(
        ceil((count("*") + 1) / _TILE_SETS).alias("tiles")
    )
    members = (
        skew_join(components.withColumnRenamed("node", "set_id"), tiles, ["root"])
        .unionByName(tiles.withColumn("set_id", col("root")))
        .join(copies.groupBy("set_id").agg(count("*").alias("n_docs")), "set_id")
        .join(_select_shingle_sets(profiles).filter(isnotnull("shingles")), "set_id")
        .withColumn("tile", pmod(xxhash64("set_id"), "tiles"))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": greatest("tile", "other")}
        )
    )

    def compare(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, least)

    schema = "set_id bigint, n_links bigint, others array<bigint>"
    return members.groupBy("root", "low", "high").applyInArrow(compare, schema)


def _compare_tiles(table: pa.Table, least: Fraction) -> pa.Table:
    """Compare each set with every set in its ``other`` tile, which may be its own tile."""
    names = ("set_id", "n_shingles", "n_docs", "tile", "other")
    ids, sizes, n_docs, tiles, other_tiles = (table[name].to_numpy() for name in names)
    shingle_lists = table["shingles"].combine_chunks()
    lengths = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    unique_indices, codes = factorize(
        shingle_lists.flatten().to_numpy().view(np.uint64)
    )
    starts = run_starts(lengths)
    in_row_set = np.zeros(len(unique_indices), bool)
    n_links = np.zeros(len(ids), np.int64)
    neighbours = [None] * len(ids)
    for tile in np.unique(tiles):
        candidates = np.flatnonzero(tiles == tile)
        tile_codes = codes[np.repeat(tiles == tile, lengths)]
        offsets = run_starts(lengths[candidates])
        for row in np.flatnonzero(other_tiles == tile):
            row_codes = codes[starts[row] : starts[row] + lengths[row]]
            in_row_set[row_codes] = True
            overlap = np.add.reduceat(in_row_set[tile_codes], offsets, dtype=np.int64)
            in_row_set[row_codes] = False
            is_similar = (
                overlap * least.denominator
                >= (sizes[row] + sizes[candidates] - overlap) * least.numerator
            )
            matches = candidates[is_similar & (candidates != row)]
            n_links[row], neighbours[row] = n_docs[matches].sum(), ids[matches]
    return pa.table(
        {
            "set_id": ids,
            "n_links": n_links,
            "others": pa.array(neighbours, pa.list_(pa.int64())),
        }
    )
