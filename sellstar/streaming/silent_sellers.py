"""Report sellers that have stopped selling, while they are silent.

Item lines arrive in the order in which they landed. The state holds three values
for each seller and a timer, which goes off once newer lines of others show that the
silence has lasted too long. The checkpoint keeps the state, and the file sink's log
each finished batch, so a restart neither loses nor repeats a report.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from sellstar.operators.staging import parse_order_items
from sellstar.sources.incremental import ANY_AGE
from sellstar.sources.raw import stream_path

SILENCE = "seller_id string, last_seen timestamp, lines_before long"
STATE = "last_seen long, lines long, reported boolean"
DAY = 86_400_000_000


def _by_day(parts: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """First and last moment (in microseconds) and lines of each day; a silence can't lie within one."""
    days = pd.DataFrame({"first": [], "last": [], "lines": []}, dtype="int64")
    for part in parts:
        at = part["_loaded_at"].astype("datetime64[us]").astype("int64")
        days = pd.concat([days, pd.DataFrame({"first": at, "last": at, "lines": 1})])
        days = days.groupby(days["first"] // DAY).agg({"first": "min", "last": "max", "lines": "sum"})
    return days


def silences(staged_items: DataFrame, days: int = 90) -> DataFrame:
    """seller_id, last_seen and lines_before of each silence of more than ``days`` days of 24 hours.

    ``staged_items`` is a stream of item lines with their ``_loaded_at``, which never
    goes back from one batch to the next. The newest line of any seller tells the time,
    to the millisecond.
    """
    limit = days * DAY

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, lines, reported = state.get if state.exists else (None, 0, True)
        found = []
        if state.hasTimedOut:
            found.append((last, lines))
            state.update((last, lines, True))
        else:
            for day in _by_day(parts).itertuples():
                if last is not None and not reported and day.first - last > limit:
                    found.append((last, lines))
                last, lines, reported = int(day.last), lines + int(day.lines), False
            state.update((last, lines, reported))
            # The watermark stays a millisecond behind the newest line, and timers go off when it has passed them.
            state.setTimeoutTimestamp(max((last + limit) // 1000 - 1, state.getCurrentWatermarkMs() + 1))
        if found:
            seen, before = zip(*found)
            yield pd.DataFrame({"seller_id": key[0], "last_seen": pd.to_datetime(list(seen), unit="us"), "lines_before": before})

    # With the smallest delay, lines that landed at the very moment where a batch ended still count in the next one.
    timed = staged_items.select("seller_id", "_loaded_at").withWatermark("_loaded_at", "1 millisecond")
    return timed.groupBy("seller_id").applyInPandasWithState(watch, SILENCE, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def report_silent_sellers(
    spark: SparkSession, items_path: str, schema: StructType, target_dir: str, checkpoint_dir: str,
    days: int = 90, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the item files that are new at ``items_path`` and return all silences reported so far."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    items = parse_order_items(reader.parquet(stream_path(items_path)), keep_loaded_at=True)
    query = (
        silences(items, days).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(target_dir)
    )
    query.awaitTermination()
    try:
        return spark.read.schema(SILENCE).parquet(target_dir)
    except AnalysisException:
        return spark.createDataFrame([], SILENCE)
