"""Registry of all jobs, keyed by name."""

from formbook.plans import (
    daily,
    features,
    forecasts,
    ingest,
    log_reports,
    master,
    model_studies,
    names,
    predictions,
    releases,
    routines,
    schedule,
    teams,
    training,
    updates,
)
from formbook.streaming import forecasts as forecast_streams
from formbook.streaming import logs as log_streams
from formbook.streaming import schedule as schedule_streams

_JOBS = (
    ingest.ingest_recent_logs,
    ingest.append_recent_logs,
    ingest.load_log_files,
    ingest.log_file_report,
    ingest.backfill_log_history,
    ingest.export_sorted_logs,
    log_reports.normalize_game_dates,
    log_reports.validate_team_logs,
    log_reports.log_dataset_summary,
    log_reports.rows_per_season,
    log_reports.team_name_directory,
    log_reports.first_logs_preview,
    log_reports.replay_ingest_windows,
    log_reports.approx_log_summary,
    log_reports.approx_stat_quantiles,
    log_reports.unpaired_games_audit,
    features.build_team_games,
    features.build_model_data,
    features.pregame_feature_matrix,
    features.latest_team_features,
    updates.update_team_games,
    updates.update_model_data,
    features.form_as_known_then,
    features.consecutive_result_runs,
    features.head_to_head_form,
    schedule.flatten_schedule_snapshots,
    schedule.snapshot_intake_report,
    schedule.game_revision_history,
    schedule.upcoming_schedule,
    schedule.upcoming_game_features,
    schedule.fresh_game_features,
    schedule.planned_rest_days,
    names.resolve_schedule_names,
    names.ambiguous_name_matches,
    names.audit_team_aliases,
    names.skipped_games_report,
    names.doubtful_form_report,
    master.upsert_games_master,
    master.label_clean_games,
    master.unpivot_game_sides,
    master.refresh_team_form,
    master.refresh_and_retrain,
    releases.run_updater,
    releases.versioned_updater_runs,
    master.repair_master_ids,
    master.merged_team_form,
    master.reconcile_logs_with_master,
    training.stratified_holdout_split,
    training.train_and_evaluate,
    training.score_with_saved_forest,
    training.fit_logistic_coefficients,
    predictions.predict_upcoming_games,
    predictions.predict_with_fresh_form,
    predictions.predict_score_margins,
    predictions.expected_remaining_wins,
    daily.logs_to_predictions,
    routines.update_train_predict,
    routines.rescore_after_new_logs,
    routines.backfill_to_model_data,
    routines.refresh_and_grade,
    routines.settle_past_predictions,
    model_studies.feature_leakage_screen,
    model_studies.training_serving_drift,
    model_studies.forest_feature_importance,
    model_studies.compare_feature_policies,
    model_studies.tune_forest_depth,
    model_studies.walk_forward_backtest,
    model_studies.evaluate_margin_model,
    forecasts.grade_forecasts,
    forecasts.forecast_accuracy,
    forecasts.forecast_class_report,
    forecasts.forecast_confusion_matrix,
    forecasts.forecast_roc_curve,
    forecasts.approx_roc_curve,
    forecasts.forecast_roc_auc,
    forecasts.forecast_calibration,
    forecasts.compare_forecast_models,
    forecasts.visitor_blindness_audit,
    forecasts.publish_forecast_sheets,
    teams.team_season_splits,
    teams.win_rate_by_rest_and_form,
    teams.opponent_adjusted_points,
    teams.team_win_strengths,
    teams.season_finish_chances,
    teams.team_identity_groups,
    log_streams.stream_log_ingest,
    log_streams.stream_team_form,
    log_streams.stream_matchup_pairing,
    log_streams.stream_feed_health,
    schedule_streams.stream_master_upsert,
    schedule_streams.stream_schedule_scoring,
    forecast_streams.stream_forecast_accuracy,
)

JOBS = {job.__name__: job for job in _JOBS}

# Maintenance jobs inspect an output directory and do not read any landed tables.
_MAINTENANCE_JOBS = (
    releases.updater_history,
    releases.stored_versions,
    releases.superseded_versions,
)

COMMANDS = JOBS | {job.__name__: job for job in _MAINTENANCE_JOBS}
