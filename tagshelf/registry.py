"""Registry of the jobs and reports that can be run by name. Each takes a session and a directory of input tables."""

from tagshelf.analytics import (
    coverage,
    downloads,
    editors,
    impact,
    lookalikes,
    quality,
    tags,
    traffic,
    workflow,
)
from tagshelf.models import catalog, growth, installs
from tagshelf.plans import enrichment, milestones, performance, segments, tagging

# Jobs publish tables to a warehouse.
JOBS = (
    tagging.tagged_apps_backfill,
    tagging.tagged_apps_day,
    tagging.editor_report,
    tagging.late_link_repair,
    performance.refresh_performance,
    performance.merge_funnel,
    enrichment.enrich_tags,
    enrichment.flag_queued,
    enrichment.flag_delisted,
    enrichment.flag_hot,
    enrichment.attach_publication_date,
    segments.segment_report,
    milestones.download_snapshot,
    milestones.stamp_milestones,
    milestones.refresh_trends,
    milestones.register_apps,
    milestones.stamp_milestone,
    milestones.prune_delisted,
    quality.input_quality_audit,
    downloads.download_spells,
)

# Reports do not modify the warehouse.
REPORTS = (
    tagging.calendar,
    tagging.resume_range,
    performance.pending_range,
    performance.pending_cohorts,
    performance.daily_funnel,
    performance.seven_day_funnel,
    segments.segment_total,
    segments.segment_editor,
    segments.segment_pie,
    segments.segment_new,
    segments.segment_hidden,
    segments.segment_hot,
    quality.late_arrival_profile,
    coverage.tagging_rejections,
    coverage.cumulative_qualification,
    coverage.threshold_sweep,
    coverage.catalog_coverage,
    coverage.untagged_top_apps,
    editors.editor_scorecard,
    editors.editor_weekly_leaderboard,
    editors.editor_rolling_output,
    editors.editor_credit_split,
    editors.editor_agreement,
    editors.editor_rating_bias,
    workflow.queue_backlog,
    workflow.queue_name_repair,
    workflow.qa_pass_rates,
    workflow.qa_sample,
    tags.tag_cooccurrence,
    tags.frequent_tag_sets,
    tags.automatic_tagger_precision,
    tags.tag_node_performance,
    tags.hot_affinity_rank,
    lookalikes.similar_apps,
    lookalikes.lookalike_groups,
    lookalikes.approx_lookalike_pairs,
    impact.tagging_lift,
    impact.tagging_lift_vs_control,
    impact.cohort_curves,
    impact.hidden_gems,
    impact.segment_weekly_trend,
    impact.segment_rate_intervals,
    traffic.funnel_rollup,
    traffic.traffic_spikes,
    traffic.traffic_concentration,
    traffic.approx_active_apps,
    traffic.approx_funnel_quantiles,
    traffic.approx_heavy_apps,
    downloads.downloads_at_tagging,
    downloads.snapshot_changes,
    downloads.tier_climb_times,
    downloads.hot_untagged_apps,
    downloads.next_tier_survival,
    catalog.predict_delisting,
    catalog.predict_internal_rating,
    installs.predict_installs,
    installs.tagging_uplift_scores,
    growth.predict_tier_jump,
    growth.forecast_category_impressions,
)
