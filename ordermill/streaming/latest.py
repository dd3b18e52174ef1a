"""Track each order's latest state in Spark's state store, emitting a retraction when it changes."""

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ordermill.operators.merging import MERGE_KEY, drop_null_keys
from ordermill.sources.shipping import ship_package

Frames = Iterator[pd.DataFrame]

# Order numbers that differ only in this many trailing digits share one state row and Python call.
_SHARED_DIGITS = 2


def state_changes(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each batch's net change in order count (``orders``) for the values of ``columns``."""
    ship_package(feed.sparkSession)
    state_json = F.to_json(F.struct(*columns)).alias("state")
    key_prefix = F.left(MERGE_KEY, F.length(MERGE_KEY) - _SHARED_DIGITS).alias("block")
    messages_df = drop_null_keys(feed).select(
        key_prefix, MERGE_KEY, "feed_id", state_json
    )
    # Deduplicate before the shuffle, so a hot key sends only a few rows to the stateful operator.
    deduplicated_df = messages_df.mapInPandas(_get_latest_per_order, messages_df.schema)
    deltas_df = deduplicated_df.groupBy("block").applyInPandasWithState(
        _update_block_state,
        outputStructType="state string, orders long",
        stateStructType="latest map<string, struct<feed_id: long, state: string>>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    parsed_state = F.from_json("state", feed.select(*columns).schema).alias("values")
    return deltas_df.select(parsed_state, "orders").select("values.*", "orders")


def _get_latest_per_order(pdfs: Frames) -> Frames:
    for pdf in pdfs:
        yield pdf.sort_values("feed_id").drop_duplicates(MERGE_KEY, keep="last")


def _update_block_state(_: tuple, pdfs: Frames, stored: GroupState) -> Frames:
    latest_by_order = dict(stored.get[0]) if stored.exists else {}
    deltas = Counter()
    for pdf in pdfs:
        for order_number, feed_id, state in zip(
            pdf[MERGE_KEY], pdf["feed_id"].tolist(), pdf["state"]
        ):
            if order_number in latest_by_order:
                previous_feed_id, previous_state = latest_by_order[order_number]
                if previous_feed_id >= feed_id:
                    continue
                deltas[previous_state] -= 1
            deltas[state] += 1
            latest_by_order[order_number] = feed_id, state
    if deltas:
        stored.update((latest_by_order,))
        yield pd.DataFrame(deltas.items(), columns=["state", "orders"])
