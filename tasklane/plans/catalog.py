"""Ready-to-run jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``todo_tasks.parquet``, ``task_actions.parquet``, ...) and returns the
job's result as a DataFrame, with the default parameters of that job.
Jobs that persist tables write them under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasklane.operators import (
    backlog,
    insights,
    intake,
    learning,
    lifecycle,
    names,
    planning,
    progress,
    recurrence,
    reports,
    timesheets,
)
from tasklane.plans import jobs
from tasklane.schema import ACTION_SCHEMA
from tasklane.streaming import clicks, common, completions, picks
from tasklane.streaming import intake as stream_intake
from tasklane.sources import fs, versioned
from tasklane.sources import tables as tb


def _tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tb.load_tasks(spark, tb.table_path(base_dir, tb.TASKS))


def _templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return tb.load_templates(spark, tb.table_path(base_dir, tb.TEMPLATES))


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return tb.load_requests(spark, tb.table_path(base_dir, tb.REQUESTS))


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return tb.load_actions(spark, tb.table_path(base_dir, tb.ACTIONS))


def _picks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tb.load_picks(spark, tb.table_path(base_dir, tb.PICKS))


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return tb.load_messages(spark, tb.table_path(base_dir, tb.MESSAGES))


# -- backlog -----------------------------------------------------------------


def run_top_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.top_tasks(_tasks(spark, base_dir))


def run_rank_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.rank_tasks(_tasks(spark, base_dir))


def run_active_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.active_tasks(_tasks(spark, base_dir))


def run_completed_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.completed_tasks(_tasks(spark, base_dir))


def run_recently_completed(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.recently_completed(_tasks(spark, base_dir))


def run_task_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.task_summary(_tasks(spark, base_dir))


def run_match_active(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.match_active(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_active_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.active_counts(_tasks(spark, base_dir))


def run_task_at_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.task_at_rank(_tasks(spark, base_dir), _picks(spark, base_dir))


def run_completion_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.completion_history(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_duplicate_active_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.duplicate_active_names(_tasks(spark, base_dir))


def run_overdue_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.overdue_tasks(_tasks(spark, base_dir))


def run_last_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    return backlog.last_completion(_tasks(spark, base_dir))


def run_load_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tasks(spark, base_dir)


def run_load_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _templates(spark, base_dir)


# -- intake ------------------------------------------------------------------


def run_dedupe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.dedupe_requests(_requests(spark, base_dir))


def run_resolve_due_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.resolve_due_dates(_requests(spark, base_dir))


def run_validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.validate_requests(_requests(spark, base_dir))


def run_build_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.build_tasks(_requests(spark, base_dir))


def run_append_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.append_tasks(_tasks(spark, base_dir), _requests(spark, base_dir))


def run_register_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.register_templates(_templates(spark, base_dir), _requests(spark, base_dir))


def run_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.reject_summary(_requests(spark, base_dir))


# -- time tracking -----------------------------------------------------------


def run_dedupe_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.dedupe_actions(_actions(spark, base_dir))


def run_start_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.start_tasks(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_pause_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.pause_tasks(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_complete_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.complete_tasks(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_replay_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.replay_actions(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_work_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.work_sessions(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_daily_timesheet(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.daily_timesheet(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_timesheet_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.timesheet_by_category(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_backlog_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.backlog_history(_tasks(spark, base_dir))


def run_unmatched_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.unmatched_actions(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_validate_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.validate_actions(_actions(spark, base_dir))


def run_changed_task_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.changed_task_rows(_tasks(spark, base_dir), _actions(spark, base_dir))


# -- recurrence ----------------------------------------------------------------

# Default days: the stored snapshot is as of 2024-06-30 23:00, and the
# commands and clicks that follow it cover July 2024.
CATCH_UP_FIRST_DAY = "2024-07-01"
CATCH_UP_LAST_DAY = "2024-07-31"
RECURRENCE_DAY = "2024-07-01"
BACKFILL_FIRST_DAY = "2024-06-01"
BACKFILL_LAST_DAY = "2024-07-01"


def run_idle_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return recurrence.idle_templates(_templates(spark, base_dir), _tasks(spark, base_dir))


def run_due_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return recurrence.due_templates(_templates(spark, base_dir), _tasks(spark, base_dir))


def run_respawn_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return recurrence.respawn_tasks(_tasks(spark, base_dir), _templates(spark, base_dir))


def run_template_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return recurrence.template_schedule(_templates(spark, base_dir), _tasks(spark, base_dir))


def run_template_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return recurrence.template_anomalies(_templates(spark, base_dir), _tasks(spark, base_dir))


def run_recurrence_catch_up(spark: SparkSession, base_dir: str) -> DataFrame:
    return recurrence.recurrence_catch_up(
        _tasks(spark, base_dir), _templates(spark, base_dir), CATCH_UP_FIRST_DAY, CATCH_UP_LAST_DAY
    )


# -- reports -------------------------------------------------------------------


def run_summary_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.summary_lines(_tasks(spark, base_dir))


def run_morning_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.morning_digest(_tasks(spark, base_dir))


def run_evening_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.evening_digest(_tasks(spark, base_dir))


def run_evening_digest_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.evening_digest_backfill(
        _tasks(spark, base_dir), BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY
    )


def run_detail_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.detail_cards(_tasks(spark, base_dir))


def run_pick_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.pick_details(_tasks(spark, base_dir), _picks(spark, base_dir))


def run_completion_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.completion_receipts(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_extract_task_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.extract_task_names(_messages(spark, base_dir))


def run_resolve_message_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.resolve_message_tasks(_messages(spark, base_dir), _tasks(spark, base_dir))


# -- analytics and learning ----------------------------------------------------


def run_hours_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.hours_by_category(_tasks(spark, base_dir))


def run_stale_timers(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.stale_timers(_tasks(spark, base_dir))


def run_estimate_vs_logged(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.estimate_vs_logged(_tasks(spark, base_dir))


def run_owner_backlog_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.owner_backlog_stats(_tasks(spark, base_dir))


def run_approx_distinct_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.approx_distinct_names(_actions(spark, base_dir))


def run_approx_hours_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.approx_hours_quantiles(_tasks(spark, base_dir))


def run_heavy_click_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.heavy_click_owners(_actions(spark, base_dir))


def run_predict_task_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning.predict_task_hours(_tasks(spark, base_dir))


def run_suggest_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning.suggest_category(_requests(spark, base_dir), _tasks(spark, base_dir))


# -- jobs that write tables ------------------------------------------------------

MORNING_DAY = "2024-07-01"
EVENING_DAY = "2024-06-30"
REBUILD_FIRST_DAY = "2024-07-01"
REBUILD_LAST_DAY = "2024-07-31"


def run_save_table(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fs.fresh_location(spark, "saved_tasks")
    return jobs.save_table_job(spark, tb.table_path(base_dir, tb.TASKS), out)


def run_intake_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.intake_job(
        spark,
        tb.table_path(base_dir, tb.TASKS),
        tb.table_path(base_dir, tb.TEMPLATES),
        tb.table_path(base_dir, tb.REQUESTS),
        fs.fresh_location(spark, "intake"),
    )


def run_apply_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.apply_actions_job(
        spark,
        tb.table_path(base_dir, tb.TASKS),
        tb.table_path(base_dir, tb.ACTIONS),
        fs.fresh_location(spark, "time_tracking"),
    )


def run_task_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.task_list_job(
        spark, tb.table_path(base_dir, tb.TASKS), fs.fresh_location(spark, "task_list")
    )


def run_morning_digest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.morning_digest_job(
        spark, tb.table_path(base_dir, tb.TASKS), fs.fresh_location(spark, "morning_digest"), MORNING_DAY
    )


def run_evening_digest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.evening_digest_job(
        spark, tb.table_path(base_dir, tb.TASKS), fs.fresh_location(spark, "evening_digest"), EVENING_DAY
    )


def run_daily_recurrence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.daily_recurrence_job(
        spark,
        tb.table_path(base_dir, tb.TASKS),
        tb.table_path(base_dir, tb.TEMPLATES),
        fs.fresh_location(spark, "recurrence"),
        RECURRENCE_DAY,
    )


def run_daily_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.daily_cycle_job(
        spark,
        tb.table_path(base_dir, tb.TASKS),
        tb.table_path(base_dir, tb.TEMPLATES),
        fs.fresh_location(spark, "daily_cycle"),
        RECURRENCE_DAY,
    )


def run_validate_task_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.snapshot_check_job(
        spark, tb.table_path(base_dir, tb.TASKS), fs.fresh_location(spark, "snapshot_check")
    )


def run_validate_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.click_check_job(
        spark, tb.table_path(base_dir, tb.ACTIONS), fs.fresh_location(spark, "click_check")
    )


def run_upsert_task_state(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fs.fresh_location(spark, "task_state")
    versioned.publish(spark, root, _tasks(spark, base_dir))
    return jobs.upsert_task_state(spark, root, tb.table_path(base_dir, tb.ACTIONS))


def run_history_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.history_rebuild(
        spark,
        tb.table_path(base_dir, tb.TASKS),
        tb.table_path(base_dir, tb.TEMPLATES),
        tb.table_path(base_dir, tb.REQUESTS),
        tb.table_path(base_dir, tb.ACTIONS),
        fs.fresh_location(spark, "history"),
        REBUILD_FIRST_DAY,
        REBUILD_LAST_DAY,
    )


def run_picks_at_click_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.picks_at_click_time(
        spark,
        tb.table_path(base_dir, tb.TASKS),
        tb.table_path(base_dir, tb.TEMPLATES),
        tb.table_path(base_dir, tb.REQUESTS),
        tb.table_path(base_dir, tb.ACTIONS),
        tb.table_path(base_dir, tb.PICKS),
        fs.fresh_location(spark, "picks"),
        REBUILD_FIRST_DAY,
        REBUILD_LAST_DAY,
    )


def run_recover_tasks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.recover_tasks_job(spark, tb.table_path(base_dir, tb.MESSAGES), fs.fresh_location(spark, "recovered"))


# -- streams, run over the stored tables until they are consumed -----------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fs.fresh_location(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def run_stream_action_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "action_dedup")
    common.run_until_done(clicks.start_action_dedup(spark, tb.table_path(base_dir, tb.ACTIONS), out, ck))
    return spark.read.schema(ACTION_SCHEMA).parquet(out).select(*lifecycle.CLICK_COLUMNS)


def run_stream_owner_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "owner_activity")
    common.run_until_done(clicks.start_owner_activity(spark, tb.table_path(base_dir, tb.ACTIONS), out, ck))
    return clicks.owner_activity(spark, out)


def run_stream_task_state(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "task_state_stream")
    snapshot = tb.table_path(base_dir, tb.TASKS)
    common.run_until_done(
        clicks.start_task_state(spark, snapshot, tb.table_path(base_dir, tb.ACTIONS), out, ck)
    )
    return clicks.task_state(spark, snapshot, out)


def run_stream_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "intake_stream")
    common.run_until_done(stream_intake.start_intake(spark, tb.table_path(base_dir, tb.REQUESTS), out, ck))
    return stream_intake.intake_tasks(spark, out)


def run_stream_pick_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "pick_stream")
    common.run_until_done(
        picks.start_pick_resolution(
            spark, tb.table_path(base_dir, tb.TASKS), tb.table_path(base_dir, tb.PICKS), out, ck
        )
    )
    return picks.resolved_picks(spark, out)


def run_stream_daily_completions(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "completions_stream")
    common.run_until_done(completions.start_daily_completions(spark, tb.table_path(base_dir, tb.TASKS), out, ck))
    return completions.daily_completions(spark, out, input_ended=True)


def run_weekly_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.weekly_review(_tasks(spark, base_dir))


def run_overdue_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.overdue_digest(_tasks(spark, base_dir))


def run_stale_template_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return recurrence.stale_templates(_templates(spark, base_dir), _tasks(spark, base_dir))


def run_recurrence_adherence(spark: SparkSession, base_dir: str) -> DataFrame:
    return recurrence.recurrence_adherence(_templates(spark, base_dir), _tasks(spark, base_dir))


def run_workload_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning.workload_forecast(_tasks(spark, base_dir))


def run_timesheet_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return timesheets.timesheet_corrections(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_overlapping_timers(spark: SparkSession, base_dir: str) -> DataFrame:
    return timesheets.overlapping_timers(_tasks(spark, base_dir), _actions(spark, base_dir))


def run_goal_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.goal_progress(_tasks(spark, base_dir))


def run_completion_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.completion_curve(_tasks(spark, base_dir))


def run_similar_task_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return names.similar_names(_tasks(spark, base_dir))


def run_archive_tasks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fs.fresh_location(spark, "archive_tasks")
    tasks = tb.table_path(base_dir, tb.TASKS)
    return jobs.archive_tasks_job(spark, tasks, f"{root}/archive", f"{root}/tasks", backlog.DEFAULT_AS_OF)
