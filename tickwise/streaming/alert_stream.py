"""Alert states kept per rule on a stream of rule evaluations.

Evaluations arrive in tick order in micro-batches of any size. Each rule's
state is the start of its current run of true conditions (epoch microseconds,
or null), held in the query's checkpointed state store, so a run that spans
micro-batches or a restart keeps its start. The state per rule is one value,
and each call handles only that rule's rows of one micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwise.operators.alerts import HOLD_SECONDS
from tickwise.sources import store

STATE_OUTPUT = "rule string, tick timestamp, state string, run_start timestamp"
STATE_SCHEMA = "run_start_us long"


def _advance(hold_us: int):
    def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("tick", kind="stable")
        run_start = state.get[0] if state.exists else None
        states, starts = [], []
        for tick, condition in zip(rows["tick"], rows["condition"]):
            tick_us = int(pd.Timestamp(tick).value // 1000)
            if bool(condition):
                run_start = tick_us if run_start is None else run_start
                states.append("firing" if tick_us - run_start >= hold_us else "pending")
                starts.append(pd.Timestamp(run_start * 1000))
            else:
                run_start = None
                states.append("normal")
                starts.append(pd.NaT)
        state.update((run_start,))
        yield pd.DataFrame({"rule": key[0], "tick": rows["tick"].values, "state": states,
                            "run_start": pd.to_datetime(pd.Series(starts, dtype="datetime64[ns]"))})
    return advance


def alert_state_updates(evaluations: DataFrame, hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """Streaming (rule, tick, state, run_start) rows from streaming evaluations (rule, tick, condition)."""
    return (evaluations.select("rule", "tick", "condition").groupBy("rule")
            .applyInPandasWithState(_advance(hold_seconds * 1_000_000), STATE_OUTPUT, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def start_alert_state_stream(evaluations: DataFrame, out_folder: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Emit alert states into ``out_folder``, one attempt folder per micro-batch write."""
    run = store.stream_run(evaluations.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_attempt(batch, out_folder, batch_id, run=run())

    return (alert_state_updates(evaluations).writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def alert_state_table(spark, out_folder: str) -> DataFrame:
    """Every emitted alert state (newest attempt of each micro-batch)."""
    return store.read_attempts(spark, out_folder, STATE_OUTPUT, partition_cols=()).drop(
        store.BATCH_COLUMN, store.ATTEMPT_COLUMN)
