"""Lease-based distributed locking for jobs that share only a file system.

A lease is a sequence of numbered *terms*, each created by an atomic rename that only one job can
win. The holder periodically touches a heartbeat file in its term and deletes it on release. Waiting
jobs start the next term once that file is gone, or has been unchanged for the lease timeout as
measured by their own clock. A crashed job therefore blocks others only until its lease expires, and
clocks do not need to be synchronized.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from threading import Event, Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tracegap.sources import files
from tracegap.sources.versioned import VersionStore

# Spark config key for the number of seconds without a heartbeat after which a lease expires. All
# jobs that share a lease must use the same value, and it must exceed their longest pause.
LEASE_SECONDS_SETTING = "spark.tracegap.lease.seconds"
DEFAULT_LEASE_SECONDS = 120

_HELD = "_HELD"
_HEARTBEATS_PER_LEASE = 6
_POLL_SECONDS = 0.25


class LeaseLostError(RuntimeError):
    """The lease expired and another job acquired it, so their writes may have interleaved."""


@contextmanager
def leased(spark: SparkSession, root: str) -> Iterator[None]:
    """Wait for the exclusive lease on ``root`` and hold it for the duration of the block."""
    lease_seconds = float(
        spark.conf.get(LEASE_SECONDS_SETTING, str(DEFAULT_LEASE_SECONDS))
    )
    term_store = VersionStore(spark, root)
    stop_event = Event()
    term = _acquire(term_store, lease_seconds)
    marker_path = f"{term_store.path(term)}/{_HELD}"

    def send_heartbeats() -> None:
        while not stop_event.wait(lease_seconds / _HEARTBEATS_PER_LEASE):
            # A failed heartbeat is tolerable because several are sent per lease timeout.
            with suppress(Py4JJavaError):
                files.touch(spark, marker_path)

    heartbeat_thread = Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    try:
        yield
        if term_store.latest() != term:
            raise LeaseLostError(
                f"another job took over {root}; build or export in full again"
            )
    finally:
        stop_event.set()
        heartbeat_thread.join()
        files.remove_owned_path(spark, marker_path)


def _acquire(term_store: VersionStore, lease_seconds: float) -> int:
    """Wait until the latest term is released or expires, then start the next and return its number."""
    spark = term_store.spark
    last_heartbeat = None
    observed_at = 0.0
    while True:
        latest_term = term_store.latest()
        modified_at = files.get_modification_time(
            spark, f"{term_store.path(latest_term)}/{_HELD}"
        )
        if (latest_term, modified_at) != last_heartbeat:
            last_heartbeat = (latest_term, modified_at)
            observed_at = time.monotonic()
        if modified_at is not None and time.monotonic() - observed_at <= lease_seconds:
            time.sleep(_POLL_SECONDS)
        elif term_store.add_after(
            latest_term, lambda folder: files.touch(spark, f"{folder}/{_HELD}")
        ):
            return latest_term + 1
