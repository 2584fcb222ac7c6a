"""Account groups and broken habits against plain Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnlens.operators import habits
from txnlens.sources.tables import distinct_transactions, read_transactions


@pytest.fixture(scope="module")
def txns(spark, sf0001):
    return distinct_transactions(read_transactions(spark, sf0001)).persist()


@pytest.mark.parametrize("slice_rows", [100_000, 40])
def test_habits_of_senders_that_span_slices(txns, slice_rows):
    rows = txns.withColumn("location", F.when(F.crc32("transaction_id") % 3 == 0, F.concat(F.lit(" "), F.upper("location"))).otherwise(F.col("location")))
    history: dict = {}
    want = {}
    for r in sorted(rows.collect(), key=lambda r: (r.timestamp, r.transaction_id)):
        devices, places = history.setdefault(r.sender_account, (set(), Counter()))
        device, place = r.device_used.strip().lower(), r.location.strip().lower()
        usual = min(places, key=lambda p: (-places[p], p)) if places else None
        new, away = bool(devices) and device not in devices, usual not in (None, place)
        want[r.transaction_id] = (new, usual, away, 12 * new + 8 * away)
        devices.add(device)
        places[place] += 1
    got = {r.transaction_id: tuple(r)[1:] for r in habits.device_location_change(rows, slice_rows).collect()}
    assert got == want and len({w[3] for w in want.values()}) == 4
