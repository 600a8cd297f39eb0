"""Queries checked against DuckDB reference SQL: name -> (job module, function, sql package)."""

CASES = {
    "person_extract": ("civix.plans.extract_jobs", "civix.operators"),
    "person_extract_by_person_id": ("civix.plans.extract_jobs", "civix.operators"),
    "person_standardised": ("civix.plans.extract_jobs", "civix.operators"),
    "source_row_counts": ("civix.plans.extract_jobs", "civix.operators"),
    "dependent_counts": ("civix.plans.extract_jobs", "civix.operators"),
    "dq_null_dob": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_unmapped_gender": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_suspect_nino": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_money_scale": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_address_quality": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_null_upn": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_coverage": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_id_overlap": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_duplicate_upn": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_note_hazards": ("civix.plans.quality_jobs", "civix.operators"),
    "case_notes_redacted": ("civix.plans.quality_jobs", "civix.operators"),
    "emergency_demand": ("civix.plans.risk_jobs", "civix.risk"),
    "dq_postcode_format": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_precision_loss": ("civix.plans.quality_jobs", "civix.operators"),
    "dq_type_hazards": ("civix.plans.quality_jobs", "civix.operators"),
    "profile_sources": ("civix.plans.quality_jobs", "civix.operators"),
    "source_constraints": ("civix.plans.quality_jobs", "civix.sources"),
    "delta_change_feed": ("civix.plans.incremental_jobs", "civix.operators"),
    "delta_high_watermark": ("civix.plans.incremental_jobs", "civix.operators"),
    "delta_lookback": ("civix.plans.incremental_jobs", "civix.operators"),
    "risk_cohort": ("civix.plans.risk_jobs", "civix.risk"),
    "risk_features": ("civix.plans.risk_jobs", "civix.risk"),
    "risk_frailty_index": ("civix.plans.risk_jobs", "civix.risk"),
    "risk_trends": ("civix.plans.risk_jobs", "civix.risk"),
    "risk_label": ("civix.plans.risk_jobs", "civix.risk"),
    "risk_note_flags": ("civix.plans.risk_jobs", "civix.risk"),
    "risk_missingness": ("civix.plans.risk_jobs", "civix.risk"),
    "risk_outliers": ("civix.plans.risk_jobs", "civix.risk"),
    "risk_segments": ("civix.plans.risk_jobs", "civix.risk"),
    "risk_person_match": ("civix.plans.risk_jobs", "civix.risk"),
    "risk_correlation": ("civix.plans.risk_jobs", "civix.risk"),
    "render_lines": ("civix.plans.delivery_jobs", "civix.operators"),
    "render_file": ("civix.plans.delivery_jobs", "civix.operators"),
    "incremental_extract_run": ("civix.plans.stream_jobs", "civix.streaming"),
    "history_stream_ingest": ("civix.plans.stream_jobs", "civix.streaming"),
}
