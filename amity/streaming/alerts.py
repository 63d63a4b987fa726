"""Alerts raised while reviews arrive, from a small record that is kept for every business."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from amity.streaming.reviews import run_files

RECENT = 10
MIN_LOW = 6
MIN_EARLIER = 10
LOW_STARS = 2
REPEAT_HORIZON = "7 days"

_ALERTS = "business_id string, loaded_at timestamp, review_id string, recent_avg double, earlier_avg double"
_RECORD = "recent array<double>, earlier long, earlier_low long, earlier_sum double, alarm boolean"


def _alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One business's new ratings, put in order and held against the ratings before them."""
    recent, n, n_low, total, alarm = state.get if state.exists else ([], 0, 0, 0.0, False)
    new = pd.concat(batches).sort_values(["loaded_at", "review_id"], ignore_index=True)
    stars = np.concatenate([np.array(recent, float), new["stars"].to_numpy(float)])
    sums = np.concatenate([[0.0], np.cumsum(stars)])
    lows = np.concatenate([[0], np.cumsum(stars <= LOW_STARS)])
    upto = np.arange(len(recent), len(stars)) + 1
    begin = np.maximum(upto - RECENT, 0)
    earlier, earlier_low, earlier_sum = n + begin, n_low + lows[begin], total + sums[begin]
    now = (lows[upto] - lows[begin] >= MIN_LOW) & (earlier >= MIN_EARLIER) & (3 * earlier_low < earlier)
    raised = np.flatnonzero(now & ~np.concatenate([[alarm], now[:-1]]))
    state.update((stars[begin[-1]:].tolist(), int(earlier[-1]), int(earlier_low[-1]), float(earlier_sum[-1]), bool(now[-1])))
    yield pd.DataFrame({
        "business_id": key[0], "loaded_at": new["loaded_at"].iloc[raised], "review_id": new["review_id"].iloc[raised],
        "recent_avg": ((sums[upto] - sums[begin]) / (upto - begin))[raised],
        "earlier_avg": (earlier_sum / np.maximum(earlier, 1))[raised]})


def run_rating_drop_alerts(reviews: DataFrame, table: str, checkpoint: str) -> None:
    """Append an alert whenever a business with a decent record starts to get mostly bad ratings.

    A business is in alarm while at least ``MIN_LOW`` of its latest ``RECENT`` ratings have ``LOW_STARS`` or fewer, after
    at least ``MIN_EARLIER`` earlier ratings of which fewer than a third had. Its state holds the latest ratings and three
    totals, so it stays small for any number of reviews. Reviews must arrive in ``loaded_at`` order; a row that
    is repeated within ``REPEAT_HORIZON`` counts once, and an edited review is a new rating.
    """
    ratings = (reviews.where("stars is not null").withWatermark("loaded_at", REPEAT_HORIZON)
               .dropDuplicatesWithinWatermark(["review_id", "loaded_at"])
               .select("business_id", "loaded_at", "review_id", "stars"))
    alerts = ratings.groupBy("business_id").applyInPandasWithState(
        _alerts, _ALERTS, _RECORD, "append", GroupStateTimeout.NoTimeout)
    run_files(alerts, table, checkpoint)
