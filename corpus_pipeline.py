"""Pipeline that turns raw documents into shuffled training shards.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA SHARDS

``DATA`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet tables. Each stage consumes the
full output of the previous one, which is first checkpointed to the shared directory. Every stage
except the last preserves its input columns. A stage's input is released once its output is
checkpointed, so at most three copies of the text exist at a time.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tracegap.llm import decontamination, mixing, quality, recipe, sharding, simhash
from tracegap.llm.frames import unique_column_name, store
from tracegap.llm.tables import read_table
from tracegap.session import session_builder
from tracegap.sources.scratch import apply_steps_with_checkpoints, temporary_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their ``lang``.

    Null and empty texts are dropped as too short. Long texts are not truncated. Duplicate rows are
    all kept or all dropped. A null or missing ``lang`` is treated as a single language. Other
    columns pass through, regardless of their names.
    """
    cutoffs = quality.calibrate_cutoffs(
        _select_operator_inputs(docs), read_table(spark, sf_dir, "labels")
    )
    return _apply_filter_operator(
        docs, lambda df: quality.apply_rules(df, cutoffs).where("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash group.

    Null, empty and other texts without words form one group. Long texts are fingerprinted in full.
    Duplicate rows are reduced to one. Other columns pass through, regardless of their names.
    """
    return simhash.drop_near_duplicates(docs, **recipe.SIMHASH_PARAMS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text.

    Null and empty texts are kept. Long texts are scanned in full. Duplicate rows are all kept or
    all dropped. Other columns pass through, regardless of their names.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")

    def drop_contaminated(df: DataFrame) -> DataFrame:
        marked_df = decontamination.mark_contamination(
            df, benchmark, **recipe.DECONTAMINATION_PARAMS
        )
        return marked_df.where(~col("contaminated"))

    return _apply_filter_operator(docs, drop_contaminated)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each ``source`` to match its weight. Copies keep their document's ID.

    A null or missing source is treated as a single source. Null and empty texts count as zero
    words, and long texts are never split. Duplicate rows are counted separately. Other columns pass
    through, regardless of their names.
    """
    weights = mixing.assign_round_robin_weights(
        _select_operator_inputs(docs), recipe.WEIGHT_CYCLE
    )
    return _apply_filter_operator(
        docs,
        lambda df: mixing.explode_copies(
            mixing.plan_mix(df, weights, **recipe.MIX_PARAMS)
        ),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows into evenly sized shards, and add ``shard`` and ``slot`` columns.

    Null, empty, long and duplicate texts get no special handling. Other columns pass through. An
    input column whose name collides with a new column is prefixed with underscores.
    """
    column_renames = {
        name: unique_column_name(docs, name) for name in ("shard", "slot")
    }
    return sharding.assign_shards(
        docs.withColumnsRenamed(column_renames), recipe.NUM_SHARDS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Empty input produces empty output.

    The caller is responsible for writing the output of the final stage.
    """
    *upstream_stages, final_stage = (
        partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES
    )
    return final_stage(
        apply_steps_with_checkpoints(
            read_table(spark, sf_dir, "documents"), upstream_stages, store
        )
    )


def _select_operator_inputs(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the columns that the operators read. A missing ``lang`` or ``source`` is set to null."""
    optional_columns = [
        col(name) if name in docs.columns else lit(None).cast("string").alias(name)
        for name in ("lang", "source")
    ]
    return docs.select("doc_id", "text", *optional_columns, *extra_columns)


def _apply_filter_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that an operator keeps, unmodified even if it reuses an input column's name."""
    return operator(
        _select_operator_inputs(docs, struct("*").alias("original"))
    ).select("original.*")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("shards", help="new folder for the result")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    with temporary_steps(spark):
        sharding.write_shards(run(spark, args.data), args.shards)


if __name__ == "__main__":
    main()
