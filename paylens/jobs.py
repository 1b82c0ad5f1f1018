"""Every job of the library by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paylens.plans import (
    associations,
    comparisons,
    curation,
    directory,
    distributions,
    drift,
    evaluation,
    exploration,
    features,
    loading,
    modeling,
    quality,
    refresh,
    relationships,
    reports,
    sampling,
    summaries,
    updates,
)
from paylens.streaming import ownership_alerts, release_ingest

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    fn.__name__: fn
    for fn in (
        reports.top_physicians,
        reports.physician_exposure,
        reports.research_exceeds_general,
        reports.top_encoded_physicians,
        reports.physician_payment_totals,
        comparisons.physician_peer_comparison,
        comparisons.product_payment_totals,
        comparisons.owner_payments,
        curation.curate_general_payments,
        updates.update_general_payments,
        refresh.refresh_from_release,
        drift.scoring_feature_drift,
        associations.feature_associations,
        directory.physician_directory,
        ownership_alerts.ownership_alerts,
        summaries.table_row_counts,
        summaries.dispute_summary,
        summaries.class_balance,
        summaries.dispute_label_audit,
        summaries.label_index,
        summaries.manufacturer_payment_totals,
        summaries.specialty_payment_totals,
        summaries.nature_payment_totals,
        summaries.monthly_payment_totals,
        quality.validate_general_payments,
        quality.repeated_payment_records,
        quality.null_profile,
        quality.column_statistics,
        quality.describe_tables,
        sampling.preview_payments,
        sampling.sample_payments,
        sampling.downsample_undisputed,
        sampling.train_test_split,
        features.build_payment_features,
        features.build_payment_features_raw,
        features.build_payment_features_orc,
        features.build_payment_features_64bit,
        features.feature_code_book,
        features.hash_collisions,
        features.column_info,
        features.complete_feature_rows,
        evaluation.roc_curve,
        evaluation.pr_curve,
        evaluation.area_under_roc,
        evaluation.area_under_pr,
        evaluation.evaluate_holdout,
        evaluation.binned_roc_curve,
        distributions.amount_histogram,
        distributions.amount_histogram_auto,
        distributions.amount_box_stats,
        distributions.approx_box_stats,
        distributions.approx_amount_quantiles,
        distributions.state_amount_density,
        modeling.fit_dispute_model,
        modeling.score_payments,
        modeling.objective_history,
        modeling.compare_feature_sets,
        modeling.dispute_model_experiment,
        modeling.hyperparameter_sweep,
        modeling.model_round_trip,
        modeling.predict_disputes_batch,
        exploration.explore_feature_table,
        exploration.transposed_sample,
        exploration.interactive_dispute_model,
        loading.route_release_files,
        loading.load_release_raw,
        loading.quarantine_malformed_lines,
        loading.load_release_clean,
        loading.load_release_folder,
        loading.release_to_reports,
        release_ingest.ingest_release_lines,
        relationships.payer_concentration,
        relationships.physician_monthly_trend,
        relationships.dispute_rate_by_nature,
        relationships.late_record_summary,
        relationships.recipient_state_drift,
        relationships.research_study_totals,
        relationships.ownership_value_change,
        relationships.payer_nature_mix,
        relationships.teaching_hospital_totals,
    )
}
