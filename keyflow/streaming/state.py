"""Per-key state functions for ``applyInPandasWithState``.

Each function receives one key's new records of a micro-batch (possibly in
several Arrow chunks, in no particular order) and the key's stored state,
applies the records and emits its output rows. The state never times out: as in
the jobs these reproduce, a key's state lives as long as the job.

The module is registered to be pickled by value, so executors need not be
able to import it.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# --- copies of records ------------------------------------------------------------

OFFSETS_PER_BITMAP = 4096
BITMAP_STATE_SCHEMA = "seen binary"


def first_records(key, pdfs, state):
    """The records of one stretch of offsets that were not seen before, each once.

    The key is topic, partition and number of the stretch. The state has a bit for each offset."""
    stored = state.get[0] if state.exists else bytes(OFFSETS_PER_BITMAP // 8)
    seen = np.unpackbits(np.frombuffer(stored, np.uint8)).astype(bool)
    for rows in pdfs:
        place = rows["offset"].to_numpy() - key[2] * OFFSETS_PER_BITMAP
        new = ~seen[place] & ~pd.Series(place).duplicated().to_numpy()
        seen[place] = True
        if new.any():
            yield rows.loc[new, [c for c in rows.columns if c != "block"]]
    state.update((np.packbits(seen).tobytes(),))


# --- regrouping with retraction ---------------------------------------------------

DELTA_SCHEMA = "color string, delta long"
VOTE_STATE_SCHEMA = "color string, partition int, offset long, ts timestamp"


def last_votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Leaves out votes that can't matter: of each user's votes for one group, only the last to
    arrive and the last of each partition stay. ``regroup_deltas`` gives the same with the rest."""
    for votes in batches:
        arrived = votes.sort_values(["timestamp", "partition", "offset"]).drop_duplicates(["key", "value"], keep="last")
        placed = votes.sort_values("offset").drop_duplicates(["key", "value", "partition"], keep="last")
        yield votes.loc[arrived.index.union(placed.index)]


def regroup_deltas(key, pdfs, state):
    """Signed moves between groups for one user: -1 from the previous group
    (when there is one) and +1 to the new one, per applied vote, netted per
    group; every touched group gets a row, even with a net move of 0.

    Input columns: value (the group), partition, offset, timestamp; they may be text. Records of a
    key are ordered by offset within its partition; a record from another
    partition than the stored one is ordered by (timestamp, partition, offset).
    Records at or before the stored position are copies already applied."""
    votes = {}
    # there are many users with few votes each, for which frames would take longer than the work itself
    for rows in pdfs:
        columns = zip(*(rows[c].tolist() for c in ("timestamp", "partition", "offset", "value")))
        votes |= {(int(p), int(o)): (pd.Timestamp(t), int(p), int(o), color) for t, p, o, color in columns}
    multi = len({partition for partition, _ in votes}) > 1
    votes = sorted(votes.values(), key=lambda vote: vote[:3] if multi else vote[1:3])
    previous = None
    if state.exists:
        previous, s_part, s_off, s_ts = state.get
        last = (pd.Timestamp(s_ts), s_part, s_off)
        votes = [v for v in votes if (v[2] > s_off if v[1] == s_part else v[:3] > last)]
    if not votes:
        return
    net = {}
    for *_, color in votes:
        if previous is not None:
            net[previous] = net.get(previous, 0) - 1
        net[color] = net.get(color, 0) + 1
        previous = color
    time, partition, offset, color = votes[-1]
    state.update((color, partition, offset, time))
    yield pd.DataFrame({"color": list(net), "delta": list(net.values())})


# --- as-of lookup -------------------------------------------------------------------

ENRICHED_SCHEMA = ("user string, purchase_partition int, purchase_offset long, "
                   "value string, matched boolean")
LOOKUP_STATE_SCHEMA = ("users array<string>, times array<long>, partitions array<int>, offsets array<long>, "
                       "cities array<string>")
# Cities are kept for so long after they were replaced, in microseconds.
HISTORY = 7 * 24 * 3600 * 1_000_000


def as_of_lookup(key, pdfs, state):
    """Enrich purchases with the city of their user current at their time.

    Input columns: user, side (0 = profile update, 1 = purchase), value, partition, offset, time
    (microseconds). A call handles many users at once, since a call for each would take longer
    than the lookups; without the column ``user``, all rows are of the user ``key[0]``. The state
    lists the users' cities in order of (time, partition, offset);
    a null one is a delete. At equal times an update goes before a purchase. Updates emit
    nothing; every purchase with a value emits one row. However late it comes, it gets
    the city of its own time, unless that was replaced more than ``HISTORY`` before the
    user's last update. Copies of updates change nothing; copies of purchases are enriched again."""
    frames = [rows for rows in pdfs if len(rows)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    known = state.get if state.exists else [[]] * 5
    users = np.array([*known[0], *(rows["user"] if "user" in rows else [key[0]] * len(rows))], object)
    user = pd.factorize(users)[0]
    time, partition, offset = (np.concatenate((np.array(old, np.int64), rows[c].to_numpy(np.int64)))
                               for c, old in zip(("time", "partition", "offset"), known[1:4]))
    values = np.array([*known[4], *(v if isinstance(v, str) else None for v in rows["value"])], object)
    purchase = np.concatenate((np.zeros(len(known[0]), bool), rows["side"].to_numpy() == 1))

    order = np.lexsort((offset, partition, purchase, time, user))
    updates = order[~purchase[order]]
    if len(updates) > len(known[0]):
        kept = updates[_recent(user[updates], time[updates], partition[updates], offset[updates])]
        state.update(tuple(column[kept].tolist() for column in (users, time, partition, offset, values)))
    bought = purchase[order] & pd.notna(values[order])
    if not bought.any():
        return
    before = np.cumsum(~purchase[order])[bought] - 1
    bought = order[bought]
    cities = np.full(len(bought), None, object)
    if len(updates):
        own = (before >= 0) & (user[updates[before]] == user[bought])
        cities[own] = values[updates[before[own]]]
    yield pd.DataFrame({
        "user": users[bought], "purchase_partition": partition[bought].astype("int32"), "purchase_offset": offset[bought],
        "value": [f"{value} -> {'null' if city is None else city}" for value, city in zip(values[bought], cities)],
        "matched": [city is not None for city in cities]})


def _recent(user: np.ndarray, time: np.ndarray, partition: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Which updates, given by user and in order, a later purchase may need: those since ``HISTORY`` before
    the user's last one, and the one before them. Of copies the last stays."""
    ends = np.append(user[1:] != user[:-1], True)
    last = time[ends][np.cumsum(ends) - ends]
    recent = time > last - HISTORY
    needed = recent.copy()
    needed[:-1] |= recent[1:] & ~ends[:-1]
    copy = ~ends[:-1] & (time[1:] == time[:-1]) & (partition[1:] == partition[:-1]) & (offset[1:] == offset[:-1])
    needed[:-1] &= ~copy
    return needed
