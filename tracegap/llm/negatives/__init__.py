"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Vectors are quantized to integers, so scores are exact and reproducible across machines. Rows are
sorted by their random-hyperplane signature (the ``bearing`` column) and then by id. The sorted rows
are split into equal-sized blocks, which avoids skew from frequent labels or vectors, and each block
is indexed with a cover tree (see ``cover_tree``). Similar vectors therefore share a tree and are
pruned together, regardless of the number of trees. The trees are materialized once and searched
twice: first for the positives, then for the negatives within each positive's score window.

The trees are never shuffled. They are scanned once per block of anchors, which tasks read from a
shared scratch directory. Each task uses its results so far to raise the pruning threshold for the
next tree, and emits only the top k across all its trees. Spark merges and materializes those
results before the next block starts, so task runtime, task memory and shuffle file size do not grow
with the number of anchors.

The search is exact. Pruning depends on the data: it skips most of a tree when vectors are clustered
or lie near a low-dimensional manifold, and almost nothing when they are uniform noise.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from tracegap.llm.frames import store
from tracegap.llm.negatives.cover_tree import (
    CoverTree,
    TopKCandidates,
    BestFirstSearch,
    SearchWindows,
    build_tree,
)
from tracegap.operators.columns import union_all
from tracegap.operators.ranking import first_per_group
from tracegap.sources.files import remove_owned_path
from tracegap.sources.scratch import new_scratch_path
from tracegap.sources.task_files import entries, resolve_arrow_uri

ROWS_PER_TREE = 8192
ANCHORS_PER_BLOCK = 16_384
# Score windows per tree traversal. Bounds the size of the intermediate matrices.
DESCENT_WINDOWS = 512

_TREE_SCHEMA = """ids array<long>, labels array<string>, width int, points binary,
    order array<long>, first array<long>, end array<long>, radius array<double>,
    first_child array<long>, end_child array<long>"""
_HITS_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)
_INT64_MAX = 2**63 - 1


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    percent_of_positive: tuple[int, int] = (80, 100),
    scale: int = 256,
    tree_rows: int = ROWS_PER_TREE,
    block_anchors: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """Build training triplets from rows of ``vec_id``, ``embedding`` and ``label``.

    A row's score is its inner product with the anchor, after each component is multiplied by
    ``scale`` and floored. An anchor's ``positives`` are the top-scoring other rows with its label.
    For each positive, the ``negatives`` are the top-scoring rows with a different label whose score
    is within the ``percent_of_positive`` range. Ties are broken by the smaller id. Returns
    ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows
    are deduplicated by id, keeping the smallest label and vector. Shorter vectors are zero-padded.
    Other columns are used only by ``is_anchor``, and empty input produces no rows. Raises an error
    if a vector's norm is so large that its scores could overflow 64 bits.
    """
    if min(positives, negatives, tree_rows, block_anchors) < 1:
        raise ValueError("counts and block sizes must be positive")
    vectors_df = store(_prepare_embeddings(embeddings, is_anchor, scale))
    anchors = vectors_df.where("is_anchor").select(
        col("vec_id").alias("anchor_id"), "label", "vector"
    )
    n_blocks = max(ceil(anchors.count() / block_anchors), 1)
    search = partial(
        _search_trees, store(build_cover_trees(vectors_df, tree_rows)), n_blocks
    )

    unbounded_window = _score_window(lit(0), lit(0), lit(-_INT64_MAX), lit(_INT64_MAX))
    positives_df = search(
        anchors.withColumn("windows", array(unbounded_window)),
        positives,
        same_label=True,
    )
    low, high = (
        col("score").cast("decimal(20)") * percent / 100
        for percent in percent_of_positive
    )
    negative_window = _score_window(
        col("vec_id"), col("score"), F.ceil(low), floor(high)
    )
    windows_df = positives_df.groupBy("anchor_id").agg(
        collect_list(negative_window).alias("windows")
    )
    return search(
        anchors.join(windows_df, "anchor_id"), negatives, same_label=False
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def build_cover_trees(
    vectors_df: DataFrame, tree_rows: int = ROWS_PER_TREE
) -> DataFrame:
    """Build cover trees, one per output row, from non-null ``vec_id``, ``label`` and integer ``vector``."""
    signature = arrow_udf(_hyperplane_signatures, "long")("vector").alias("bearing")
    return (
        vectors_df.select(signature, "vec_id", "label", "vector")
        .orderBy("bearing", "vec_id")
        .mapInArrow(partial(_build_tree_batches, tree_rows), _TREE_SCHEMA)
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    squared_norm = (
        aggregate(components, lit(0.0), lambda acc, x: acc + x * x) * scale**2
    )
    vector = when(
        squared_norm < 2.0**62,
        transform(components, lambda x: floor(x * scale).cast("int")),
    ).otherwise(raise_error(concat(lit("scores would overflow for vec_id "), "vec_id")))
    valid_df = embeddings.where(
        isnotnull("vec_id") & isnotnull("label") & is_finite
    ).select(
        col("vec_id").cast("long"),
        col("label"),
        vector.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    deduplicated_df = first_per_group(
        valid_df, ["vec_id"], ["label", "vector", desc("is_anchor")]
    )
    return deduplicated_df.withColumn("label", col("label").cast("string"))


def _hash_partition_id(key: str, n_partitions: int) -> Column:
    return pmod(xxhash64(key), lit(n_partitions)).cast("int")


def _score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = {
        "positive_id": positive_id,
        "positive_score": positive_score,
        "low": low,
        "high": high,
    }
    return struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def _search_trees(
    trees_df: DataFrame,
    n_blocks: int,
    anchors: DataFrame,
    count: int,
    *,
    same_label: bool,
) -> DataFrame:
    """Return the top ``count`` rows for each of the anchors' ``windows``, with their ``rank``."""
    spark = trees_df.sparkSession
    scratch_dir = new_scratch_path(spark, "anchors")
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        desc("score"), "vec_id"
    )

    def search_block(block: int) -> DataFrame:
        search_partition = partial(
            _search_anchor_block,
            resolve_arrow_uri(spark, f"{scratch_dir}/block={block}"),
            count,
            same_label,
        )
        hits_df = trees_df.mapInArrow(search_partition, _HITS_SCHEMA).withColumn(
            "rank", row_number().over(rank_window)
        )
        return store(hits_df.where(col("rank") <= count))

    try:
        blocks_df = anchors.withColumn(
            "block", _hash_partition_id("anchor_id", n_blocks)
        )
        blocks_df.repartition("block").write.partitionBy("block").parquet(scratch_dir)
        return union_all([search_block(block) for block in range(n_blocks)])
    finally:
        remove_owned_path(spark, scratch_dir)


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest vector)."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _hyperplane_signatures(vectors: pa.Array) -> pa.Array:
    """Compute LSH signatures with one bit per hyperplane. Zero-padding does not affect them."""
    points = _to_padded_matrix(vectors)
    hyperplanes = np.random.RandomState(0).standard_normal((points.shape[1], 64))
    # Integer coefficients keep the products exact, so a retried task sorts its rows the same way.
    sign_bits = points @ np.rint(32 * hyperplanes) > 0
    return pa.array(np.packbits(sign_bits, axis=1).view(">i8").ravel().astype(np.int64))


def _build_tree_batches(
    tree_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= tree_rows:
            yield _build_tree_record(buffer.slice(0, tree_rows))
            buffer = buffer.slice(tree_rows)
    if buffer:
        yield _build_tree_record(buffer)


def _build_tree_record(rows: pa.Table) -> pa.RecordBatch:
    rows = rows.sort_by("vec_id")
    points = _to_padded_matrix(rows["vector"].combine_chunks())
    return pa.record_batch(
        {
            "ids": [rows["vec_id"].to_numpy()],
            "labels": [rows["label"].to_pylist()],
            "width": pa.array([points.shape[1]], pa.int32()),
            "points": [points.astype("<i4").tobytes()],
            **{name: [values] for name, values in build_tree(points)._asdict().items()},
        }
    )


def _search_anchor_block(
    block_uri: str, count: int, same_label: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_batches = [
        _AnchorBatch(anchors, count, same_label)
        for anchors in _read_anchor_block(block_uri)
    ]
    for record in (row for batch in batches for row in batch.to_struct_array()):
        tree = CoverTree(
            *[record[name].values.to_numpy() for name in CoverTree._fields]
        )
        ids = record["ids"].values
        labels = record["labels"].values.dictionary_encode()
        shape = len(ids), record["width"].as_py()
        points = np.frombuffer(record["points"].as_py(), "<i4").reshape(shape)
        for anchor_batch in anchor_batches:
            anchor_batch.search(tree, points, ids, labels)
    for anchor_batch in anchor_batches:
        yield anchor_batch.hits()


def _read_anchor_block(uri: str) -> Iterator[pa.RecordBatch]:
    """Yield a block's anchors in batches of about ``DESCENT_WINDOWS`` windows."""
    filesystem, directory = FileSystem.from_uri(uri)
    for entry in entries(filesystem, directory, "*.parquet"):
        with pq.ParquetFile(entry.path, filesystem=filesystem) as file:
            for anchors in file.iter_batches(use_threads=False):
                batch_size = max(
                    DESCENT_WINDOWS * len(anchors) // len(anchors["windows"].flatten()),
                    1,
                )
                yield from (
                    anchors.slice(offset, batch_size)
                    for offset in range(0, len(anchors), batch_size)
                )


class _AnchorBatch:
    """A batch of anchors searched together against successive trees, with their running top k."""

    def __init__(self, anchors: pa.RecordBatch, count: int, same_label: bool) -> None:
        self._anchors = anchors
        self._count = count
        self._same_label = same_label
        self._asked = anchors["windows"].flatten()
        self._query = pc.list_parent_indices(anchors["windows"]).to_numpy()
        self._leaders = TopKCandidates(len(self._query), count)

    def search(
        self,
        tree: CoverTree,
        points: np.ndarray,
        ids: pa.Array,
        labels: pa.DictionaryArray,
    ) -> None:
        """Search a tree, considering only rows that could enter the current top k."""
        windows = SearchWindows(
            self._query,
            np.maximum(self._asked.field("low").to_numpy(), self._leaders.bar),
            self._asked.field("high").to_numpy(),
            _find_indices(self._anchors["label"], labels.dictionary)[self._query],
            np.full(len(self._query), self._same_label),
            _find_indices(self._anchors["anchor_id"], ids)[self._query],
        )
        queries = _to_padded_matrix(self._anchors["vector"], points.shape[1])
        search = BestFirstSearch(
            tree, points, labels.indices.to_numpy(), queries, windows, self._count
        )
        window, point, score = search.run()
        self._leaders.offer(window, ids.to_numpy()[point], score)

    def hits(self) -> pa.RecordBatch:
        """Return the top-k rows for each window across all trees searched."""
        window, vec_id, score = self._leaders.results()
        return pa.record_batch(
            {
                "anchor_id": self._anchors["anchor_id"].take(self._query[window]),
                "positive_id": self._asked.field("positive_id").take(window),
                "positive_score": self._asked.field("positive_score").take(window),
                "vec_id": vec_id,
                "score": score,
            }
        )


def _find_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
