"""Streaming ingestion of announced downloads into the raw archive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracegap.jobs import ingest
from tracegap.keys import SESSION_KEY
from tracegap.plans import landing
from tracegap.sources.archive import RawArchive
from tracegap.sources.scratch import materialize
from tracegap.sources.tables import Feed
from tracegap.streaming.inbox import for_each_batch


def start_download_ingestion(
    announcements: DataFrame,
    read_feed: Callable[[], Feed],
    archive: RawArchive,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest each announced download, unless the archive has a newer one for the same session.

    ``read_feed`` is called for every micro-batch to pick up the provider's latest files. The
    archive's ledger determines which downloads are pending, so replaying a batch is idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        feed = landing.filter_feed(read_feed(), batch_df)
        announced_df = landing.get_current_downloads(feed)
        archived_df = (
            archive.landings()
            .select(*announced_df.columns)
            .join(announced_df, SESSION_KEY, "left_semi")
        )
        latest_df = landing.get_latest_downloads(archived_df.unionByName(announced_df))
        ingest.land_downloads(
            feed,
            materialize(ingest.find_pending_downloads(latest_df, archive)),
            archive,
        )

    return for_each_batch(
        announcements, process_batch, checkpoint_dir, trigger_interval
    )
