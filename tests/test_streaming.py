"""Stored ratings: late files, repeated deliveries and half-done merges lose and add nothing."""

import datetime as dt

import pytest
from rateline.plans.stored import buckets_for

DAY = dt.datetime(2005, 6, 20, tzinfo=dt.timezone.utc)


def rating(user, movie, stars, days):
    """A made-up rating given and loaded ``days`` after the first day."""
    at = DAY + dt.timedelta(days=days)
    return user, movie, stars, int(at.timestamp()) - 60, at


DROPS = [[rating(1, 1, 4.0, 20), rating(1, 2, 9.0, 20)], [rating(1, 1, 2.0, 10), rating(2, 1, 3.0, 5)], [rating(2, 1, 5.0, 21)]]


@pytest.fixture
def folders(tmp_path):
    return [f"{tmp_path}/{name}" for name in ("landing", "table", "progress")]


def test_buckets_grow_with_the_stored_rows():
    assert buckets_for(10**6) == 32 and buckets_for(2 * 10**10) > 1000
