"""Lease-based mutual exclusion between jobs, and concurrent commits to the marts."""

import time

import pytest

from tests.test_publishing import SimulatedOutageError, collect_entrants, fact
from tracegap.session import run_concurrently
from tracegap.sources import files
from tracegap.sources.leases import LEASE_SECONDS_SETTING, LeaseLostError, leased
from tracegap.sources.scratch import materialize
from tracegap.sources.versioned import VersionStore

LEASE_TIMEOUT_SECONDS = 1.5


@pytest.fixture
def impatient(spark):
    session = spark.newSession()
    session.conf.set(LEASE_SECONDS_SETTING, str(LEASE_TIMEOUT_SECONDS))
    return session


def acquire_lease_and_crash(spark, root):
    VersionStore(spark, str(root)).add(
        lambda version_dir: files.touch(spark, f"{version_dir}/_HELD")
    )


def test_active_holder_keeps_lease_beyond_timeout(impatient, tmp_path):
    events = []

    def hold_lease():
        with leased(impatient, str(tmp_path)):
            events.append("in")
            time.sleep(2 * LEASE_TIMEOUT_SECONDS if len(events) == 1 else 0.1)
            events.append("out")

    run_concurrently(impatient, [hold_lease] * 4)
    assert events == ["in", "out"] * 4


def test_stale_lease_is_taken_over_after_timeout(impatient, tmp_path):
    acquire_lease_and_crash(impatient, tmp_path)
    start_time = time.monotonic()
    with leased(impatient, str(tmp_path)):
        assert time.monotonic() - start_time > LEASE_TIMEOUT_SECONDS


def test_lease_is_released_on_failure_and_raises_when_lost(spark, tmp_path):
    with pytest.raises(SimulatedOutageError), leased(spark, str(tmp_path)):
        raise SimulatedOutageError
    assert not list(tmp_path.rglob("_HELD"))
    with pytest.raises(LeaseLostError), leased(spark, str(tmp_path)):
        acquire_lease_and_crash(spark, tmp_path)
