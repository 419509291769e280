"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are merged first, so only distinct texts are compared. Texts that share a MinHash
band become candidate pairs, which are pruned by a posterior test on their signatures. Only the
texts of the remaining pairs are read again to compute their exact similarity.

Pairs are never materialized as individual Spark rows, and no task has to process an entire large
group. Large buckets and near-duplicate families are split into blocks, and each pair of blocks
forms a tile of bounded size. A tile returns one row per text, with its link count and the minimum
ID of its connected component within the tile.

Deduplication needs only the clusters, not every link. In that mode, a large family is first
compared with a few pivot texts, and texts connected by that pass need no pairwise comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from feedweir.cluster import write_aside
from feedweir.llm.batches import (
    as_bytes,
    combine_hashes,
    factorize,
    counts_to_offsets,
    map_slices,
    slice_by_cost,
    concat_ranges,
    run_starts,
    segment_sums,
)
from feedweir.llm.corpus import join_packed
from feedweir.llm.minhash import MinHashSketcher, hash_shingles
from feedweir.operators.components import connected_components
from feedweir.operators.joins import Lookup

# Maps bucket entries (the input of ``_generate_candidate_pairs``) to their verified links.
LinkSearchFn = Callable[[DataFrame], DataFrame]

_PAIRS_PER_BATCH = 50_000
_PIVOTS_PER_FAMILY = 16


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking texts whose ``shingle_words``-gram similarity reaches ``threshold``.

    Every link is verified. The false negative rate is below twice ``tolerance`` for pairs exactly
    at the threshold, and much lower for more similar pairs. A block is limited to roughly
    ``block_texts`` texts or ``block_shingles`` shingles, whichever is reached first. These limits
    bound memory usage and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 3e-6
    n_hashes: int = 256
    block_texts: int = 256
    block_shingles: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``n_links`` per document.

    ``n_links`` counts the other documents at or above the threshold, including exact duplicates.
    ``class_id`` is the minimum ``doc_id`` in the connected component. Words are split on ASCII
    whitespace and compared exactly. A text shorter than a shingle links only to texts with the same
    words, and null or blank texts have no links. Rows with a null ID are excluded. Rows that share
    an ID are treated as one document, using the text with the lowest hash. Other columns are
    ignored.
    """
    return _assign_clusters(docs, settings, _find_all_links).selectExpr(
        "id AS doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum ``doc_id``, preserving all columns.

    Clusters are defined by :func:`cluster_near_duplicates`. All rows with a null ID are kept.
    """
    duplicates = _assign_clusters(docs, settings, _find_spanning_links).filter(
        "id <> class_id OR repeats > 1"
    )
    duplicate_lookup = Lookup(
        duplicates.selectExpr("id", "IF(id = class_id, content, NULL) AS content"), "id"
    )
    unique_docs = join_packed(
        docs, duplicate_lookup, "left_anti", id=col("doc_id")
    ).select("row.*")
    if duplicate_lookup.rows.filter("content IS NOT NULL").isEmpty():
        return unique_docs
    repeated_id_rows = join_packed(
        docs,
        duplicate_lookup.keyed_by("id", "content"),
        "left_semi",
        **_row_key_columns(),
    )
    return unique_docs.union(repeated_id_rows.dropDuplicates(["id"]).select("row.*"))


def _row_key_columns() -> dict[str, Column]:
    return {"id": col("doc_id").cast("bigint"), "content": xxhash64("text")}


def _assign_clusters(
    docs: DataFrame,
    settings: JoinSettings,
    find_links: Callable[[DataFrame, LinkSearchFn], DataFrame],
) -> DataFrame:
    sketcher = MinHashSketcher(
        settings.threshold, settings.tolerance, settings.n_hashes
    )
    keys = [key.alias(name) for name, key in _row_key_columns().items()]
    rows = docs.filter("doc_id IS NOT NULL").select(*keys, "text")
    unique_docs = _deduplicate_with_counts(
        _compute_signatures(rows, sketcher, settings), "id", "repeats"
    )
    unique_texts = _deduplicate_with_counts(
        unique_docs.filter("size > 0").drop("repeats"), "fingerprint", "copies"
    )
    candidates = _find_candidates(unique_texts, sketcher)

    def search_links(entries: DataFrame) -> DataFrame:
        pairs = _generate_candidate_pairs(entries, sketcher, settings)
        return write_aside(_verified(pairs, candidates, rows, settings))

    clusters = _build_clusters(find_links(_entries(candidates, settings), search_links))
    assignments = unique_texts.join(clusters, expr("id = node"), "left").selectExpr(
        "fingerprint",
        "coalesce(smallest, id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    doc_metadata = unique_docs.select("id", "content", "repeats", "fingerprint")
    singleton_defaults = {
        "class_id": coalesce("class_id", "id"),
        "n_links": coalesce("n_links", lit(0)),
    }
    cluster_lookup = Lookup(assignments.filter("n_links > 0"), "fingerprint")
    return cluster_lookup.join(doc_metadata, stored=True).withColumns(
        singleton_defaults
    )


def _compute_signatures(
    rows: DataFrame, sketcher: MinHashSketcher, settings: JoinSettings
) -> DataFrame:
    """Compute each row's ``fingerprint``, shingle count (``size``) and MinHash ``signature``."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(texts, settings.shingle_words)
        fingerprints = [
            xxhash.xxh3_128_digest(text_hashes)
            for text_hashes in np.split(hashes, offsets[1:-1])
        ]
        signatures = [
            signature.tobytes() for signature in sketcher.signatures(hashes, offsets)
        ]
        fields = [
            pa.array(fingerprints),
            pa.array(np.diff(offsets)),
            pa.array(signatures),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "size", "signature"])

    sketch = map_slices(
        sketch_batch, col("text"), "fingerprint binary, size bigint, signature binary"
    )
    return rows.select("id", "content", sketch.alias("sketch")).select(
        "id", "content", "sketch.*"
    )


def _deduplicate_with_counts(rows: DataFrame, key: str, count: str) -> DataFrame:
    """Keep the minimum row per key, add the key's row count and materialize the result."""
    min_row = F.min(struct(*rows.drop(key).columns)).alias("least")
    deduplicated = rows.groupBy(key).agg(min_row, F.count("*").alias(count))
    return write_aside(deduplicated.select(key, "least.*", count))


def _find_candidates(texts: DataFrame, sketcher: MinHashSketcher) -> DataFrame:
    """Return the texts that share an LSH bucket, with their ``buckets`` and ``family``.

    ``family`` is the minimum text ID across those buckets. A bucket key stores the band index in
    its upper bits. Buckets with identical members are deduplicated to the first one, since a pair
    is only evaluated in its first shared band.
    """
    band_bytes = sketcher.band_bytes
    shift = _band_shift(sketcher)
    band_expr = f"substring(signature, 1 + band * {band_bytes}, {band_bytes})"
    key_expr = f"shiftleft(bigint(band), {shift}) | shiftrightunsigned(xxhash64({band_expr}), {64 - shift})"
    keys_expr = f"transform(sequence(0, {sketcher.n_bands - 1}), band -> {key_expr})"
    entries = texts.selectExpr("id", f"explode({keys_expr}) AS bucket")
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min("id").alias("least"),
        bit_xor(xxhash64("id")).alias("roster"),
    )
    by_membership = bucket_stats.filter("members > 1").groupBy(
        "members", "least", "roster"
    )
    bucket_lookup = Lookup(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("roster"), "bucket"
    )
    by_text = bucket_lookup.join(entries, "inner", stored=True).groupBy("id")
    bucket_list = collect_list(struct("bucket", "members")).alias("buckets")
    return write_aside(
        by_text.agg(F.min("least").alias("family"), bucket_list).join(texts, "id")
    )


def _band_shift(sketcher: MinHashSketcher) -> int:
    return 63 - sketcher.n_bands.bit_length()


def _entries(suspects: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per text and ``bucket``, with its verification ``block`` within its family.

    In families with more texts than fit in one block, a few are sampled by hash as pivots.
    """
    n_blocks_expr = f"greatest(count(*) / {settings.block_texts}, sum(size) / {settings.block_shingles})"
    size_aggs = [expr(f"ceil({n_blocks_expr}) AS blocks"), F.count("*").alias("kin")]
    family_lookup = Lookup(suspects.groupBy("family").agg(*size_aggs), "family")
    is_sampled = f"pmod(xxhash64(family, id), kin) < {_PIVOTS_PER_FAMILY}"
    return family_lookup.join(suspects, "inner", stored=True).selectExpr(
        "id",
        "signature",
        "family",
        "xxhash64(family, pmod(xxhash64(id), blocks)) AS block",
        f"kin > {settings.block_texts} AND {is_sampled} AS is_pivot",
        "inline(buckets)",
    )


def _find_all_links(entries: DataFrame, search: LinkSearchFn) -> DataFrame:
    """Find all links, counting each one once."""
    return search(entries.selectExpr("*", "true AS is_host", "members AS hosts"))


def _find_spanning_links(entries: DataFrame, search: LinkSearchFn) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    The first pass compares pivots with the members of their buckets. The second skips only the
    pairs within each bucket's largest cluster, so the cost of a well-connected family is linear in
    its size.
    """
    pivot_counts = (
        entries.filter("is_pivot").groupBy("bucket").agg(F.count("*").alias("hosts"))
    )
    pivot_lookup = Lookup(pivot_counts, "bucket")
    if not pivot_lookup.count:
        return _find_all_links(entries, search)
    # Put the pivots in a dedicated block so that each non-pivot text is sent to only one tile.
    pivot_columns = {
        "is_host": col("is_pivot"),
        "block": expr("IF(is_pivot, xxhash64(family), block)"),
    }
    pivot_clusters = _build_clusters(
        search(
            pivot_lookup.join(entries, "inner", stored=True).withColumns(pivot_columns)
        )
    )
    cluster_lookup = Lookup(
        pivot_clusters.selectExpr("node AS id", "smallest AS root", "links"), "id"
    )

    cluster_sizes = (
        cluster_lookup.join(entries, "inner").groupBy("bucket", "root").count()
    )
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        F.max("count").alias("guests"),
        max_by("root", struct("count", "root")).alias("settled"),
    )
    labeled_entries = Lookup(largest_clusters, "bucket").join(
        cluster_lookup.join(entries), probe=entries
    )
    is_outside_largest = "coalesce(root <> settled, true)"
    n_outside_largest = "members - coalesce(guests, 0)"
    remaining_links = search(
        labeled_entries.selectExpr(
            "*", f"{is_outside_largest} AS is_host", f"{n_outside_largest} AS hosts"
        )
    )
    return cluster_lookup.rows.unionByName(remaining_links)


def _build_clusters(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its total ``links`` and its cluster's ``smallest`` ID."""
    nodes = links.groupBy(col("id").alias("node")).agg(F.sum("links").alias("links"))
    return connected_components(nodes, links.selectExpr("id AS a", "root AS b"))


def _generate_candidate_pairs(
    entries: DataFrame, sketcher: MinHashSketcher, settings: JoinSettings
) -> DataFrame:
    """Return one row per ``tile`` (block pair), with its candidate ``pairs`` as a flat ID array.

    ``hosts`` is the number of a bucket's ``members`` flagged ``is_host``. Flagged entries are
    compared with every member; pairs of unflagged entries are skipped.
    """
    n_flagged_blocks = f"int(ceil(hosts / {settings.block_texts}))"
    n_unflagged_blocks = f"int(ceil((members - hosts) / {settings.block_texts}))"
    replicated_entries = entries.filter("hosts > 0").selectExpr(
        "*",
        f"IF(is_host, 0, {n_flagged_blocks}) + pmod(hash(id), IF(is_host, {n_flagged_blocks}, {n_unflagged_blocks})) AS own",
        f"explode(sequence(0, {n_flagged_blocks} + IF(is_host, {n_unflagged_blocks}, 0) - 1)) AS other",
    )
    block_pairs = replicated_entries.groupBy(
        "bucket", least("own", "other"), greatest("own", "other")
    ).agg(
        expr("bool_and(own = other) AS one_sided"),
        expr(
            "sort_array(collect_list(struct(own > other AS upper, id, block, signature))) AS seats"
        ),
    )

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _prune_pairs(batch, sketcher)

    candidate_pairs = block_pairs.select("bucket", "one_sided", "seats").mapInArrow(
        prune_batches, "tile bigint, pairs array<bigint>"
    )
    return write_aside(
        candidate_pairs.groupBy("tile").agg(
            flatten(collect_list("pairs")).alias("pairs")
        )
    )


def _prune_pairs(
    tables: pa.RecordBatch, sketcher: MinHashSketcher
) -> Iterator[pa.RecordBatch]:
    """Prune pairs by signature, within one block of a bucket or between two of its blocks."""
    sizes = tables["seats"].value_lengths().to_numpy()
    is_upper, ids, blocks, packed_signatures = tables["seats"].flatten().flatten()
    is_upper = is_upper.to_numpy(False)
    ids = ids.to_numpy()
    blocks = blocks.to_numpy().view(np.uint64)
    signatures = sketcher.unpack(as_bytes(packed_signatures))
    offsets = counts_to_offsets(sizes)
    bands = (tables["bucket"].to_numpy() >> _band_shift(sketcher)).repeat(sizes)

    indices = np.arange(len(ids))
    ends = offsets[1:].repeat(sizes)
    cross_block_counts = segment_sums(is_upper, offsets).repeat(sizes) * ~is_upper
    pair_counts = np.where(
        tables["one_sided"].to_numpy(False).repeat(sizes),
        ends - indices - 1,
        cross_block_counts,
    )
    for chunk in slice_by_cost(pair_counts, _PAIRS_PER_BATCH):
        left = indices[chunk].repeat(pair_counts[chunk])
        right = concat_ranges(ends[chunk] - pair_counts[chunk], pair_counts[chunk])
        retained = sketcher.survivors(signatures, left, right)
        left, right = left[retained], right[retained]
        is_first_band = (
            sketcher.first_shared_band(signatures[left], signatures[right])
            == bands[left]
        )
        pair_indices = np.stack([left[is_first_band], right[is_first_band]], axis=1)

        tiles = combine_hashes(
            blocks[pair_indices].min(axis=1), blocks[pair_indices].max(axis=1)
        ).view(np.int64)
        order = np.argsort(tiles)
        starts = run_starts(tiles[order])
        pairs = pa.ListArray.from_arrays(
            2 * np.append(starts, len(order)), ids[pair_indices[order]].ravel()
        )
        yield pa.record_batch({"tile": tiles[order[starts]], "pairs": pairs})


def _verified(
    pairs: DataFrame, suspects: DataFrame, rows: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify candidate pairs and return each linked text's ``links`` and ``root`` per tile."""
    tile_members = pairs.selectExpr(
        "tile AS place", "explode(array_distinct(pairs)) AS id"
    )
    candidate_keys = suspects.select("id", "content", "copies").join(
        tile_members, "id", "left_semi"
    )
    matched_rows = Lookup(candidate_keys, "id", "content").join(
        rows, "inner", stored=True
    )
    candidate_texts = matched_rows.dropDuplicates(["id"])

    def verify_tile(tile: pa.Table, texts: pa.Table) -> pa.Table:
        pair_ids = tile["pairs"].combine_chunks().flatten().to_numpy()
        return _verify_pairs(pair_ids.reshape(-1, 2), texts.sort_by("id"), settings)

    tiles = pairs.groupBy("tile").cogroup(
        candidate_texts.join(tile_members, "id").groupBy("place")
    )
    return tiles.applyInArrow(verify_tile, "id bigint, root bigint, links bigint")


def _verify_pairs(
    pairs: np.ndarray, texts: pa.Table, settings: JoinSettings
) -> pa.Table:
    ids = texts["id"].to_numpy()
    copy_counts = texts["copies"].to_numpy()
    hashes, offsets = hash_shingles(
        texts["text"].combine_chunks(), settings.shingle_words
    )
    unique_hashes, codes = factorize(hashes)
    shingle_sets = [
        text_codes[run_starts(text_codes)]
        for text_codes in map(np.sort, np.split(codes, offsets[1:-1]))
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    left, right = np.searchsorted(ids, pairs[np.argsort(pairs[:, 0])]).T
    starts = run_starts(left)
    last_seen_in = np.full(len(unique_hashes), -1, np.int32)
    intersections = []
    for text_idx, candidates in zip(left[starts], np.split(right, starts[1:])):
        last_seen_in[shingle_sets[text_idx]] = text_idx
        is_shared = (
            last_seen_in[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            == text_idx
        )
        intersections.append(
            np.add.reduceat(
                is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
        )
    intersections = np.concatenate(intersections)
    threshold = Fraction(settings.threshold).limit_denominator()
    is_similar = (
        intersections * threshold.denominator
        >= (sizes[left] + sizes[right] - intersections) * threshold.numerator
    )

    src = np.concatenate([left[is_similar], right[is_similar]])
    dst = np.concatenate([right[is_similar], left[is_similar]])
    link_counts = np.bincount(src, copy_counts[dst], len(ids)).astype(np.int64)
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )
