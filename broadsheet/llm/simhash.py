"""Cluster near-duplicates by SimHash, using deletion-variant signatures to find similar fingerprints.

When split into `d // 2 + 1` segments, two fingerprints within Hamming distance `d` have a segment that differs in at
most one bit. Replacing that bit with a wildcard makes the segments equal, so an equi-join on all single-wildcard
variants of every segment finds every such pair. Candidate pairs are then verified by Hamming distance.

Identical fingerprints are deduplicated before the search. Fingerprints that share a segment are indexed together in
blocks of bounded size, so the index stops growing once every segment value is present. Each candidate block pair is
verified independently and emits at most one edge per member, rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from broadsheet.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from broadsheet.llm.tables import select_document_texts, without
from broadsheet.operators.skew import skew_join
from broadsheet.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Fingerprints that share a segment are hash-partitioned into blocks of roughly this size.
BLOCK_SIZE = 1024

_BITS = 64
_LINKS_HELD = 2**20


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by bitwise majority vote over its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. Text with fewer than `shingle_words` words
    forms a single shingle; text with no words returns 0.
    """
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id, fingerprint` for every document, computed from its full text."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in batch], pa.int64()
        )

    return select_document_texts(documents).select(
        "doc_id", simhash_udf(F.col("text").cast("binary")).alias("fingerprint")
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for every document; see `group_fingerprints`.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other. Empty input returns no rows. See
    `broadsheet.llm.tables` for the handling of null and duplicate ids.
    """
    return group_fingerprints(
        materialize(fingerprints(documents, shingle_words), "fingerprints"),
        max_distance,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate cluster."""
    return without(
        documents,
        find_near_duplicates(documents, shingle_words, max_distance).filter(
            "doc_id != component_id"
        ),
    )


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add `component_id`, the smallest id in each connected component, to rows of `doc_id, fingerprint`.

    Two fingerprints share an edge if their Hamming distance is at most `max_distance`.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    unique_fingerprints = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "fingerprint-classes",
    )
    roots = connected_components(_build_edges(unique_fingerprints, max_distance))
    components = unique_fingerprints.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return skew_join(fingerprints_df, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _build_edges(unique_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges between `node`s that give the same connected components as all pairs within `max_distance`."""
    blocks = materialize(
        _blocks(unique_fingerprints, max_distance // 2 + 1), "fingerprint-blocks"
    )
    candidate_pairs = materialize(
        _candidate_block_pairs(blocks, max_distance), "block-meetings"
    )
    joined = candidate_pairs
    for side in ("left", "right"):
        members = blocks.select(
            F.col("block").alias(side), F.col("members").alias(f"{side}_members")
        )
        joined = skew_join(joined, members, side, like=candidate_pairs)
    member_pairs = joined.select("left_members", "right_members")
    return member_pairs.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance), EDGE_SCHEMA
    )


def _blocks(unique_fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Group fingerprints into blocks whose `members` share the same `segment` value in bits `low` to `high`.

    `all` and `any` hold the bitwise AND and OR of the members' fingerprints.
    """
    boundaries = [_BITS * index // num_segments for index in range(num_segments + 1)]
    segment_structs = [
        F.struct(
            F.lit(low).alias("low"),
            F.lit(stop - 1).alias("high"),
            F.col("fingerprint")
            .bitwiseAND(int(np.uint64(2**stop - 2**low).astype(np.int64)))
            .alias("segment"),
        )
        for low, stop in pairwise(boundaries)
    ]
    segments = unique_fingerprints.select(
        "fingerprint", "node", F.inline(F.array(*segment_structs))
    )
    block_counts = segments.groupBy("low", "segment").agg(
        F.ceil(F.count("*") / BLOCK_SIZE).alias("parts")
    )
    hot_segments = materialize(block_counts.filter("parts > 1"), "crowded-segments")
    with_block_counts = skew_join(segments, hot_segments, ["low", "segment"], "left")
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    blocks = with_block_counts.groupBy(
        "low", "high", "segment", salt.alias("part")
    ).agg(
        F.collect_list(F.struct("fingerprint", "node")).alias("members"),
        F.bit_and("fingerprint").alias("all"),
        F.bit_or("fingerprint").alias("any"),
    )
    return blocks.drop("part").withColumn("block", F.monotonically_increasing_id())


def _candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return unique `left, right` pairs of blocks that share a variant and may contain near-duplicate fingerprints.

    Segments that differ in one bit share exactly one variant, with a 0 at the wildcard position in one and a 1 in the
    other. Equal segments share all their variants, so they are joined on the segment itself instead.
    """
    wildcard_mask = F.expr("shiftleft(1L, wildcard)")
    variants = blocks.withColumn(
        "wildcard", F.explode(F.sequence("low", "high"))
    ).withColumns(
        {
            "variant": F.col("segment").bitwiseOR(wildcard_mask),
            "hides_one": F.col("segment").bitwiseAND(wildcard_mask) != 0,
        }
    )
    zero_variants = variants.filter("NOT hides_one")
    one_variants = variants.filter("hides_one")
    one_bit_pairs = zero_variants.alias("a").join(
        one_variants.alias("b"), ["variant", "wildcard"]
    )
    equal_pairs = blocks.alias("a").join(blocks.alias("b"), ["segment", "low"])
    equal_pairs = equal_pairs.filter(
        "a.block < b.block OR (a.block = b.block AND a.all != a.any)"
    )
    # Lower bound on Hamming distance: count the bits that differ in every cross-block pair. Exact for singleton blocks.
    may_match = F.expr("bit_count((a.all & ~b.any) | (b.all & ~a.any))") <= max_distance
    pair_columns = F.col("a.block").alias("left"), F.col("b.block").alias("right")
    return reduce(
        DataFrame.union,
        (
            pairs.filter(may_match).select(*pair_columns)
            for pairs in (one_bit_pairs, equal_pairs)
        ),
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges, n_buffered = [], 0
        for (left, left_nodes), (right, right_nodes) in zip(
            *map(_members, batch.columns)
        ):
            left_indices, right_indices = np.nonzero(
                np.bitwise_count(left[:, None] ^ right) <= max_distance
            )
            edges.append((left_nodes[left_indices], right_nodes[right_indices]))
            n_buffered += len(left_indices)
            if n_buffered > _LINKS_HELD:
                edges = [compute_star_edges(*map(np.concatenate, zip(*edges)))]
                n_buffered = 0
        if edges:
            yield pa.record_batch(
                list(compute_star_edges(*map(np.concatenate, zip(*edges)))),
                ["node", "root"],
            )


def _members(blocks: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the unsigned fingerprints and node ids of each block."""
    hashes, nodes = (field.to_numpy() for field in blocks.values.flatten())
    hashes = hashes.view(np.uint64)
    return (
        (hashes[start:stop], nodes[start:stop])
        for start, stop in pairwise(blocks.offsets.to_pylist())
    )
