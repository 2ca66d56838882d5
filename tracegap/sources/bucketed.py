"""Sample storage bucketed by lap, for archives that are analysed repeatedly.

Shuffling the samples by lap dominates the cost of nearly every analysis. A bucketed table shuffles
once at write time, so per-lap statistics, windows and joins need no further shuffle of the samples.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracegap.keys import LAP_KEY
from tracegap.operators.series import get_block_rows


def write_bucketed_by_lap(
    samples: DataFrame, table_name: str, path: str, buckets: int
) -> DataFrame:
    """Write staged samples to a new catalog table with one file per bucket, and return it.

    Each bucket is read by one task, so use about one bucket per two million samples. All samples
    of a lap share a bucket, so a lap that is too large for one task raises ``ValueError``.
    Deduplicate heavily duplicated samples with ``distinct`` first.
    """
    max_rows = get_block_rows(samples.sparkSession)
    if not samples.groupBy(*LAP_KEY).count().where(col("count") > max_rows).isEmpty():
        raise ValueError(
            f"a lap has more than {max_rows} samples and would overload its bucket"
        )
    writer = samples.repartition(buckets, *LAP_KEY).write.bucketBy(buckets, *LAP_KEY)
    writer.saveAsTable(table_name, format="parquet", path=path)
    return samples.sparkSession.table(table_name)
