"""Table schemas and shared feature column definitions."""

FLOAT_FEATURES = ("ccv_30_d", "hours_streamed_30_d", "tips_30_d")
INTEGER_FEATURES = (
    "stream_days_30_d",
    "prior_invites",
    "account_age_days",
    "peak_viewers",
    "followers",
    "lifetime_views",
)
NUMERIC_FEATURES = FLOAT_FEATURES + INTEGER_FEATURES
CATEGORICAL_FEATURES = ("most_played_game", "country", "language")
FLAG_FEATURES = (
    "is_weekend_invite",
    "is_tipping_panel",
    "is_bot_command_usage",
    "is_overlay",
    "is_website_visit",
    "is_se_live",
    "is_alert_box_fired",
    "is_sesp_page_visit",
    "is_open_stream_report",
)

# Hyperparameters recorded for each tuning trial.
HYPERPARAMETERS = (
    "n_estimators",
    "learning_rate",
    "max_depth",
    "min_child_weight",
    "scale_pos_weight",
    "subsample",
    "colsample_bytree",
    "reg_alpha",
    "reg_lambda",
)

# Model types. A FOLD is one member of a cross-validated, calibrated classifier.
CLASSIFIER = "CLASSIFIER"
REGRESSOR = "REGRESSOR"
FOLD = "FOLD"


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_FEATURES_DDL = ", ".join(
    [
        _columns_ddl(FLOAT_FEATURES, "double"),
        _columns_ddl(INTEGER_FEATURES, "bigint"),
        _columns_ddl(CATEGORICAL_FEATURES, "string"),
        _columns_ddl(FLAG_FEATURES, "int"),
    ]
)

TABLE_SCHEMAS = {
    "invitations": f"application_id string, is_accept int, {_FEATURES_DDL}",
    "creator_features": f"channel_id string, {_FEATURES_DDL}, refreshed_at timestamp_ntz",
    "sponsorships": (
        "application_id string, campaign_id bigint, channel_id string, status string, "
        "status_at timestamp_ntz, offer_usd decimal(10,2), is_automated boolean, message string, "
        "loaded_at timestamp_ntz"
    ),
    "list_uploads": "upload_id bigint, uploaded_at timestamp_ntz, file_name string, file_bytes binary",
    "list_entries": (
        "entry_id bigint, list_id bigint, channel_id string, country string, note string, "
        "added_at timestamp_ntz"
    ),
    "stored_models": (
        "model_id bigint, kind string, saved_at timestamp_ntz, feature_names array<string>, "
        "base_margin double, knots array<struct<score double, rate double>>, slope double, intercept double"
    ),
    "tree_nodes": (
        "model_id bigint, tree_no int, node_no int, input_no int, threshold double, left_no int, "
        "right_no int, missing_left boolean, leaf_value double"
    ),
    "model_inputs": "input_no int, input_name string, feature string, category_value string",
    "candidate_models": (
        "candidate_id bigint, run_id bigint, model_type string, objective string, finished_at timestamp_ntz"
    ),
    "holdout_predictions": "candidate_id bigint, application_id string, is_accept int, prediction double",
    "tuning_trials": (
        "trial_id bigint, study_id bigint, trial_no int, objective string, trial_state string, score double, "
        f"params struct<{_columns_ddl(HYPERPARAMETERS, 'double')}>, started_at timestamp_ntz"
    ),
    "trial_rounds": "trial_id bigint, round_no int, aucpr double",
}
