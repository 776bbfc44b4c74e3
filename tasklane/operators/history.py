"""Rebuild task rows from everything that happened, in time order.

What happens to a task name depends only on the rows, templates, commands and
clicks of that name. Between two commands or daily runs the clicks of a name
change the same rows, so each such stretch is summed up first: the time its
clicks add among themselves, its first click, and the state it ends in. One
name's clicks are spread over as many tasks as it has days. The names are then
replayed on their own, from a few events for each day.

Rows that were completed before stay as they are: of them the replay only
needs to know when their name was last completed.

At equal times a daily run comes first, then commands, then clicks; a click
changes only rows that exist. A click delivered twice changes nothing the
second time.
"""

from __future__ import annotations

import datetime as _dt
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tasklane.functions.order import is_active, is_completed
from tasklane.functions.time import MILLI_HOUR_MICROS, epoch_micros
from tasklane.schema import (
    ACTIONS,
    COMPLETE,
    COMPLETED,
    HIATUS,
    IN_PROGRESS,
    NOT_STARTED,
    PAIR,
    START,
    TASK_COLUMNS,
    TASK_SCHEMA,
)

_ROW, _TEMPLATE, _DONE, _COMMAND, _CLICK = range(5)
_EPOCH = _dt.datetime(1970, 1, 1)
_SECOND = 1_000_000
_DAY = 86_400 * _SECOND

# The task table, with the exact times from and until which each row was active.
LIFE_SCHEMA = StructType(
    [*TASK_SCHEMA.fields, *[StructField(c, TimestampNTZType()) for c in ("alive_from", "alive_until")]]
)

# What the replay reads and changes of a row; the other columns only pass through.
_STATE = ["seq", "created_at", "status", "started_at", "logged_hours", "completed", "completed_at"]
_READ = ["request_id", "recurring", "interval_days", *_STATE]
# What it reads of a stretch of clicks.
_SUMMARY = ["first", "last", "started", "done", "added"]
_WRITTEN = [*_STATE, "alive_from", "alive_until"]


def _micros(time: _dt.datetime) -> int:
    return (time - _EPOCH) // _dt.timedelta(microseconds=1)


class NameHistory:
    """The task rows of one name as its events arrive. Times are microseconds since 1970."""

    def __init__(self, runs: Sequence[int]):
        self.rows: list[dict] = []
        self.templates: list[dict] = []
        self.last_done: int | None = None
        self.runs = runs
        self.next_run = 0

    def _active(self) -> list[dict]:
        return [r for r in self.rows if r["status"] != COMPLETED]

    def run_until(self, time: int | None) -> None:
        """Do the daily runs up to and including ``time``, or all that are left."""
        end = len(self.runs) if time is None else bisect_right(self.runs, time)
        for now in self.runs[self.next_run : end] if self.templates else ():
            if not self._active():
                done = [r["completed_at"] for r in self.rows if r["completed_at"] is not None]
                done += [] if self.last_done is None else [self.last_done]
                waited = now - max(done) if done else None
                self.rows += [_fresh(t, now) for t in self.templates if waited is None or waited >= t["interval_days"] * _DAY]
        self.next_run = max(self.next_run, end)

    def command(self, row: dict) -> None:
        self.rows.append(row)
        if row["recurring"]:
            self.templates.append(row.copy())

    def stretch(self, time: int, first_action: str, last_action: str, started: int | None, done: int | None, added: int) -> None:
        """Apply clicks with no command or daily run between them, the first of them at ``time``."""
        active = self._active()
        if not active:
            return
        # The timer of the first row in the order of the table counts.
        first = min(active, key=lambda r: (r["seq"], -r["request_id"] if r["seq"] < 0 else r["request_id"]))
        if first_action != START and first["status"] == IN_PROGRESS and first["started_at"] is not None:
            added += max(0, (time - first["started_at"] + MILLI_HOUR_MICROS // 2) // MILLI_HOUR_MICROS)
        for r in active:
            if added and r["logged_hours"] is not None:
                r["logged_hours"] = (round(r["logged_hours"] * 1000) + added) / 1000
            if started is not None:
                r["started_at"] = started
            if last_action == COMPLETE:
                r |= {"status": COMPLETED, "completed": True, "completed_at": done - done % _SECOND, "alive_until": done}
            else:
                r["status"] = IN_PROGRESS if last_action == START else HIATUS


def _fresh(template: dict, now: int) -> dict:
    return template | {
        "seq": now // _SECOND,
        "created_at": now,
        "status": NOT_STARTED,
        "started_at": None,
        "logged_hours": 0.0,
        "completed": False,
        "completed_at": None,
        "alive_from": now,
    }


def stretches(clicks: DataFrame, commands: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """The clicks of each name between two of its commands or daily runs as one row.

    ``commands`` has requested_at; the daily runs fall on the wall-clock time
    of ``run_time``. Clicks after the first complete of a stretch have no effect.
    Times are returned in microseconds since 1970.
    """
    at, order, action = F.col("at"), F.col("order"), F.col("action")
    both = clicks.select(*PAIR, epoch_micros(F.col("ts")).alias("at"), F.col("action_id").alias("order"), "action").union(
        commands.select(*PAIR, epoch_micros(F.col("requested_at")), "request_id", F.lit(None).cast("string"))
    )
    day = F.floor((at - _micros(run_time)) / _DAY).alias("day")
    is_command = action.isNull()
    # Every column below follows this one order, so that a day's rows are moved and sorted once.
    in_day = Window.partitionBy(*PAIR, "day").orderBy(at, (~is_command).cast("int"), order, action)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    stepped = (
        both.select("*", day)
        .select(
            "*",
            F.count_if(is_command).over(so_far).alias("part"),
            (F.count_if(action == COMPLETE).over(so_far) - F.coalesce(action == COMPLETE, F.lit(False)).cast("int")).alias("completes"),
            F.lag("action").over(in_day).alias("previous"),  # null after a command
            F.lag("at").over(in_day).alias("previous_at"),
            F.lead("action").over(in_day).alias("next"),
        )
        .withColumn("completes_before", F.coalesce(F.max(F.when(is_command, F.col("completes"))).over(so_far), F.lit(0)))
        .where(~is_command & (F.col("completes") == F.col("completes_before")))
    )
    timer = F.when(F.col("previous") == START, F.col("previous_at") - F.pmod("previous_at", F.lit(_SECOND)))
    worked = F.greatest(F.lit(0), F.floor((at - timer + MILLI_HOUR_MICROS // 2) / MILLI_HOUR_MICROS))
    is_last = F.col("next").isNull() | (action == COMPLETE)
    code = F.array_position(F.array(*map(F.lit, ACTIONS)), action)  # numbers are summed up without sorting
    summed = stepped.groupBy(*PAIR, "day", "part").agg(
        F.min("at").alias("at"),
        F.max(F.when(F.col("previous").isNull(), code)).alias("first"),
        F.max(F.when(is_last, code)).alias("last"),
        F.max(F.when(action == START, at - F.pmod(at, F.lit(_SECOND)))).alias("started"),
        F.max(F.when(action == COMPLETE, at)).alias("done"),
        F.coalesce(F.sum(F.when((action != START) & timer.isNotNull(), worked)), F.lit(0)).alias("added"),
    )
    return summed.select(*PAIR, "at", *_SUMMARY)


def _events(df: DataFrame, kind: int, at: Column | None = None) -> DataFrame:
    """The frame's rows as events; columns an event lacks are null."""
    types = {f.name: f.dataType for f in TASK_SCHEMA.fields} | dict.fromkeys(_SUMMARY, "bigint")
    columns = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    at = F.lit(None) if at is None else at
    return df.select(*columns, F.lit(kind).alias("_kind"), at.cast("bigint").alias("_at"))


def _lists(batch: pa.RecordBatch, names: Sequence[str]) -> list[list]:
    """Columns as Python values, times as microseconds."""
    columns = [batch.column(c) for c in names]
    return [(c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist() for c in columns]


def _table(rows: list[dict], sources: pa.Table) -> Iterator[pa.RecordBatch]:
    """Replayed rows, with the columns that only pass through taken from the rows they came from."""
    taken = sources.take(pa.array([r["source"] for r in rows], pa.int64()))
    columns = {c: taken.column(c) for c in TASK_COLUMNS}
    for c in _WRITTEN:
        kind = columns[c].type if c in columns else pa.timestamp("us")
        values = pa.array([r[c] for r in rows], pa.int64() if pa.types.is_timestamp(kind) else kind)
        columns[c] = values.cast(kind)
    yield from pa.table(columns).combine_chunks().to_batches()


def replay_lives(
    tasks: DataFrame, templates: DataFrame, commands: DataFrame, clicks: DataFrame, runs: Sequence[_dt.datetime]
) -> DataFrame:
    """The task table after all commands, clicks and daily runs, with alive_from and alive_until.

    These are the exact times between which a row was active, null for rows
    completed before. ``commands`` are task rows as built, with the time of their
    request as requested_at; ``runs`` are at least one, a day apart.
    """
    clicks = clicks.where(F.col("action").isin(*ACTIONS))
    named = F.col("owner_id").isNotNull() & F.col("task").isNotNull()
    last_done = tasks.where(is_completed() & named).groupBy(*PAIR).agg(F.max("completed_at").alias("completed_at"))
    events = (
        _events(tasks.where(is_active() & named), _ROW)
        .union(_events(templates, _TEMPLATE))
        .union(_events(last_done.where("completed_at IS NOT NULL"), _DONE))
        .union(_events(commands, _COMMAND, epoch_micros(F.col("requested_at"))))
        .union(_events(stretches(clicks, commands, runs[0]), _CLICK, F.col("at")))
    )
    in_time = [*PAIR, F.col("_at").asc_nulls_first(), "_kind", "request_id"]
    times = [_micros(run) for run in runs]
    actions = [None, *ACTIONS]

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, history, sources = None, NameHistory(times), None
        for b in batches:
            new = pa.Table.from_batches([b]).select(TASK_COLUMNS)
            sources = new if sources is None else pa.concat_tables([sources, new])
            finished = []
            is_click = pc.equal(b.column("_kind"), _CLICK)
            summaries = zip(*_lists(b.filter(is_click), _SUMMARY))
            states = zip(*_lists(b.filter(pc.invert(is_click)), _READ))
            events = zip(*_lists(b, [*PAIR, "_kind", "_at"]))
            for source, (owner, task, kind, at) in enumerate(events, len(sources) - len(new)):
                if (owner, task) != name:
                    history.run_until(None)
                    finished += history.rows
                    name, history = (owner, task), NameHistory(times)
                if at is not None:
                    history.run_until(at)
                if kind == _CLICK:
                    first, last, *clicked = next(summaries)
                    history.stretch(at, actions[first], actions[last], *clicked)
                    continue
                row = dict(zip(_READ, next(states)))
                row |= {"source": source, "alive_from": at if kind == _COMMAND else row["created_at"], "alive_until": None}
                if kind == _ROW:
                    history.rows.append(row)
                elif kind == _TEMPLATE:
                    history.templates.append(row)
                elif kind == _DONE:
                    history.last_done = row["completed_at"]
                else:
                    history.command(row)
            yield from _table(finished, sources)
            # The last name may go on in the next batch: keep what its rows came from.
            unfinished = history.rows + history.templates
            sources = sources.take(pa.array([r["source"] for r in unfinished], pa.int64()))
            for k, r in enumerate(unfinished):
                r["source"] = k
        history.run_until(None)
        if sources is not None:
            yield from _table(history.rows, sources)

    replayed = events.repartition(*PAIR).sortWithinPartitions(*in_time).mapInArrow(replay, LIFE_SCHEMA)
    alive_from = F.when(is_active(), F.col("created_at")).alias("alive_from")
    untouched = tasks.where(is_completed() | ~named)
    return untouched.select(*TASK_COLUMNS, alive_from, F.lit(None).cast("timestamp_ntz").alias("alive_until")).union(replayed)


def replay_names(
    tasks: DataFrame, templates: DataFrame, commands: DataFrame, clicks: DataFrame, runs: Sequence[_dt.datetime]
) -> DataFrame:
    """The task table after all commands, clicks and daily runs; see :func:`replay_lives`."""
    return replay_lives(tasks, templates, commands, clicks, runs).select(*TASK_COLUMNS)
