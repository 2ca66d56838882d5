"""Near-duplicate detection using SimHash and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): two fingerprints
within the Hamming radius agree on all bits of at least one mask, so no matching pair is missed.

Only distinct fingerprints are bucketed, so exact duplicates add no comparisons. An oversized bucket
is split into blocks, and each pair of blocks is compared in its own tile, which bounds the work per
task without skipping any comparison. The tile count is quadratic in the bucket size, so very large
buckets are first rebucketed using masks over only the bits in which their members differ. Each
bucket or tile emits a spanning forest rather than all matching pairs.
"""

from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from tracegap.llm.expressions import utf8
from tracegap.llm.frames import (
    lookup_join,
    unique_column_name,
    sparse_lookup_join,
    store,
)
from tracegap.llm.kernels import apply_per_document, shingle_hashes
from tracegap.operators.components import connected_components
from tracegap.operators.skew import join_by_group, with_group_totals

FINGERPRINT_BITS = 64

# A bucket with more fingerprints than this is split into blocks of about this size.
BLOCK_SIZE = 512

# Tiling replicates a fingerprint once per block, and rebucketing once per mask. Rebucket only above
# this many blocks per mask, which leaves headroom for tiling the resulting smaller buckets.
BLOCKS_PER_MASK = 4
# Each round roughly halves the number of bits that can differ in a bucket: 32, then 16, then 8.
MAX_REBUCKET_ROUNDS = 2

_BUCKET_KEY = ["table", "bucket"]


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text as a signed long.

    ASCII letters are lowercased, and every shingle of ``shingle_words`` words, including repeats,
    is hashed with XXH64. A bit is set if it is set in more than half of the hashes. A shorter text
    is treated as a single shingle, and a null or blank text has fingerprint 0.
    """
    return apply_per_document(
        partial(_simhash, length=shingle_words), "long", utf8(text)
    )


def covering_masks(radius: int) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` signed masks, at least one of which excludes any ``radius`` bits.

    Each bit position is assigned a nonzero vector of ``radius + 1`` bits, and mask ``v`` keeps the
    positions whose vector has an odd dot product with ``v``. For any ``radius`` vectors, some
    nonzero ``v`` is orthogonal to all of them.
    """
    num_masks = (1 << radius + 1) - 1
    masks = [
        sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if (bit % num_masks + 1 & table).bit_count() % 2
        )
        for table in range(1, num_masks + 1)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def masks_over(varying: int, radius: int) -> list[int]:
    """Return covering masks restricted to the bits set in ``varying``, each keeping about half."""
    bits = np.array(
        [1 << bit for bit in range(FINGERPRINT_BITS) if varying >> bit & 1], np.uint64
    )
    return (bits @ _balanced_parities(radius)[: len(bits)]).view(np.int64).tolist()


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``radius``.
    """
    block_id = pmod(F.hash("fingerprint"), col("blocks"))
    tile_key = [*_BUCKET_KEY, "low", "high"]
    tiles_df = (
        hash_into_buckets(fingerprints_df, radius, block_size)
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least(block_id, "other"), "high": greatest(block_id, "other")}
        )
        # Nearly all buckets hold one fingerprint, so map-side aggregation would save nothing.
        .repartition(*tile_key)
        .groupBy(*tile_key)
        .agg(collect_list("fingerprint").alias("members"))
    )

    def has_neighbour(a: Column) -> Column:
        return exists(
            "members", lambda b: (a < b) & (bit_count(a.bitwiseXOR(b)) <= radius)
        )

    build_forest = partial(_spanning_forest, radius=radius)
    return (
        tiles_df.where(size("members") > 1)
        .where(exists("members", has_neighbour))
        .select(
            inline(
                apply_per_document(
                    build_forest, "array<struct<a: long, b: long>>", "members"
                )
            )
        )
    )


def hash_into_buckets(
    fingerprints_df: DataFrame, radius: int, block_size: int
) -> DataFrame:
    """Return a row per ``fingerprint``, ``table`` and ``bucket``, with the bucket's ``blocks`` count.

    Any two fingerprints within the radius share at least one bucket.
    """
    masks = array(*[lit(mask).cast("long") for mask in covering_masks(radius)])
    bucketed_df = _apply_masks(fingerprints_df, masks, table=col("turn"))
    oversized_df = _find_oversized_buckets(bucketed_df, block_size)
    for _ in range(MAX_REBUCKET_ROUNDS):
        to_rebucket_df = oversized_df.where(
            col("blocks") > BLOCKS_PER_MASK * size(masks)
        ).drop("blocks")
        if to_rebucket_df.isEmpty():
            break
        rebucketed_df = _rebucket(
            store(join_by_group(bucketed_df, to_rebucket_df, _BUCKET_KEY, "left_semi")),
            radius,
        )
        bucketed_df = join_by_group(
            bucketed_df, to_rebucket_df, _BUCKET_KEY, "left_anti"
        ).unionByName(rebucketed_df)
        oversized_df = _find_oversized_buckets(bucketed_df, block_size)
    return join_by_group(bucketed_df, oversized_df, _BUCKET_KEY, "left").fillna(
        {"blocks": 1}
    )


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints that differ in at most ``radius`` bits are connected, and ``component_id`` is the
    minimum id in the connected component. Null and blank texts share fingerprint 0 and are matched
    like any other. Rows with a null id also connect others; a component of only such rows has a
    null id. ``text_hash`` distinguishes rows that share an id. Other columns are not returned.
    """
    return _assign_components(documents, shingle_words, radius, block_size).drop("root")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Keep the row with the minimum id in each ``group_near_duplicates`` group, with all its columns.

    A row with a null id is kept only if its group has no non-null id. Ties on id are broken by text
    hash, and among rows with the same id and text an arbitrary one is kept. Only rows that have a
    duplicate are shuffled.
    """
    variants_df = store(
        _assign_components(documents, shingle_words, radius, block_size)
        .groupBy("root", "doc_id", "text_hash")
        .count()
    )
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    duplicates_df = store(
        with_group_totals(variants_df, ["root"], best=F.min(sort_key))
        .withColumn("stays", sort_key == col("best"))
        .where(~col("stays") | (col("count") > 1))
        .select("doc_id", "text_hash", "stays")
    )

    match_col = unique_column_name(documents, "variant")
    join_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    unique_df = sparse_lookup_join(
        documents, duplicates_df, join_keys, match_col, "left_anti"
    )
    if duplicates_df.where("stays").isEmpty():
        return unique_df
    exact_duplicates_df = sparse_lookup_join(
        documents, duplicates_df.where("stays"), join_keys, match_col, "inner"
    )
    return unique_df.unionByName(
        exact_duplicates_df.dropDuplicates([match_col]).drop(match_col)
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, block_size: int
) -> DataFrame:
    if shingle_words < 1 or radius < 0:
        raise ValueError(
            "shingle_words must be positive, and radius must not be negative"
        )
    fingerprints_df = store(
        documents.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, radius, block_size), "a", "b"
    )
    with_root_df = lookup_join(
        distinct_df, roots_df, {"node": col("fingerprint")}, "link"
    ).select(
        "fingerprint", "first_id", coalesce("link.root", "fingerprint").alias("root")
    )
    components_df = with_group_totals(
        store(with_root_df), ["root"], component_id=F.min("first_id")
    )
    return join_by_group(fingerprints_df, components_df, ["fingerprint"]).select(
        "doc_id", "text_hash", "fingerprint", "component_id", "root"
    )


def _apply_masks(fingerprints_df: DataFrame, masks: Column, table: Column) -> DataFrame:
    """Return one row per fingerprint and mask. ``table`` may reference ``turn``, the mask index."""
    bucket = col("fingerprint").bitwiseAND(col("mask"))
    return fingerprints_df.select("*", posexplode(masks).alias("turn", "mask")).select(
        "fingerprint", table.alias("table"), bucket.alias("bucket")
    )


def _rebucket(bucketed_df: DataFrame, radius: int) -> DataFrame:
    """Rehash each bucket into its own tables, using masks over the bits in which its members differ."""
    varying = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    masks = apply_per_document(
        partial(masks_over, radius=radius), "array<long>", "varying"
    )
    bucket_masks_df = store(
        bucketed_df.groupBy(*_BUCKET_KEY)
        .agg(varying.alias("varying"))
        .withColumn("masks", masks)
    )
    # A hash collision between table ids merges their buckets, which only adds comparisons.
    table = F.hash(*_BUCKET_KEY, "turn")
    return _apply_masks(
        join_by_group(bucketed_df, bucket_masks_df, _BUCKET_KEY), col("masks"), table
    )


@cache
def _balanced_parities(radius: int) -> np.ndarray:
    """Return a 0/1 matrix whose n-th row indicates which masks keep the n-th bit.

    Each bit's vector is chosen greedily to favour the masks with the fewest bits so far.
    """
    vectors = np.arange(1, 1 << radius + 1)
    parities = np.bitwise_count(vectors[:, None] & vectors) % 2
    selected: list[int] = []
    for _ in range(FINGERPRINT_BITS):
        selected.append(
            int(np.argmax(parities @ 0.5 ** parities[selected].sum(axis=0)))
        )
    return parities[selected].astype(np.uint64)


def _find_oversized_buckets(bucketed_df: DataFrame, block_size: int) -> DataFrame:
    """Return the buckets larger than ``block_size``, with their ``blocks`` count."""
    return store(
        bucketed_df.groupBy(*_BUCKET_KEY)
        .agg(ceil(count("*") / block_size).cast("int").alias("blocks"))
        .where(col("blocks") > 1)
    )


def _simhash(text: bytes, length: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    hashes = shingle_hashes(b" ".join(words), min(length, len(words)))
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _spanning_forest(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Link each member to the minimum of its connected component, using breadth-first search."""
    unvisited = np.sort(np.array(members, np.int64))
    edges = []
    while len(unvisited) > 1:
        root, frontier, unvisited = int(unvisited[0]), unvisited[:1], unvisited[1:]
        while len(frontier) and len(unvisited):
            distances = np.bitwise_count(
                (frontier[:, None] ^ unvisited).view(np.uint64)
            )
            within_radius = (distances <= radius).any(axis=0)
            frontier, unvisited = unvisited[within_radius], unvisited[~within_radius]
            edges += [(member, root) for member in frontier.tolist()]
    return edges
