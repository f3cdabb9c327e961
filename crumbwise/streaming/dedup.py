"""Redelivered messages in a stream, told apart with keyed state that expires.

A watermark would bound the state too, but it also discards every message
older than itself, although such a message may never have been seen. Here each
key remembers when it was last published. A message is a copy if its key was
delivered before and at most the horizon lies between the two publish times. A
key is forgotten once the horizon has passed since its last delivery, so state
is bounded by the keys of one horizon, and a late original is kept however late it is.
Keys are kept in groups, and a timer removes a group that gets no more messages.
The timer runs on the time of arrival, by which no message is ever late.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def flag_copies(messages: DataFrame, key: Column, group: Column, horizon_seconds: int) -> DataFrame:
    """``key``, ``seq``, ``batch_id`` and whether the message is a ``copy``, for a stream of messages.

    ``key`` is text. Messages of one key must share their ``group``, a number; a group
    should hold many keys, since each is judged in a call of its own, yet only as
    many as fit in memory. Deliveries of a key are taken in the order of ``seq``
    within a micro-batch, so the lowest is the original. A message without a publish time
    counts as published with the delivery before it.
    """
    horizon = horizon_seconds * 1_000_000

    def judged(group: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(parts)).sort_values("seq")
        expired = state.getCurrentWatermarkMs() - horizon_seconds * 1000
        last = {k: (t, at) for k, t, at in zip(*state.get) if at >= expired} if state.exists else {}
        arrived, copies = int(rows["arrived"].max()), []
        for k, published in zip(rows["key"].tolist(), rows["published"].tolist()):
            before = last[k][0] if k in last else None
            time = (before or 0) if pd.isna(published) else int(published)
            copies.append(before is not None and time - before <= horizon)
            last[k] = (time if before is None else max(time, before), arrived)
        state.update((list(last), [t for t, _ in last.values()], [at for _, at in last.values()]))
        state.setTimeoutTimestamp(arrived + horizon_seconds * 1000)
        yield pd.DataFrame({"key": rows["key"], "seq": rows["seq"], "day": rows["day"], "copy": copies})

    keyed = messages.withColumn("clock", F.current_timestamp()).withWatermark("clock", "1 second").select(
        group.alias("group"), key.alias("key"), "clock", F.unix_millis("clock").alias("arrived"), "seq",
        F.unix_date("batch_id").alias("day"), F.unix_micros(F.col("published_at").cast("timestamp")).alias("published"))
    return (keyed.groupBy("group").applyInPandasWithState(
        judged, "key string, seq long, day int, copy boolean", "keys array<string>, last array<long>, arrived array<long>",
        "append", GroupStateTimeout.EventTimeTimeout)
        .select("key", "seq", F.date_from_unix_date("day").alias("batch_id"), "copy"))
