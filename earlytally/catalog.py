"""Registry of all jobs, grouped by topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from earlytally.analysis.cures import ballot_cure_cases
from earlytally.analysis.habits import (
    channel_switching,
    early_voter_cohorts,
    ongoing_list_churn,
    voter_history,
)
from earlytally.analysis.identity import person_level_returns, voter_identity_clusters
from earlytally.analysis.pace import pace_vs_previous_election, return_milestones
from earlytally.analysis.raking import rake_returns
from earlytally.analysis.reminders import outstanding_voter_list
from earlytally.analysis.scores import party_threshold_sweep, support_score_bands
from earlytally.analysis.sketches import (
    approx_distinct_voters,
    approx_election_overlap,
    approx_frequent_ids,
    approx_score_quantiles,
)
from earlytally.analysis.turnout import ongoing_return_rates, precinct_turnout
from earlytally.audits.anomalies import precinct_return_anomalies
from earlytally.audits.geography import (
    geography_mismatch_flows,
    locality_name_suggestions,
    precinct_crosswalk,
)
from earlytally.audits.matching import join_fanout_audit, unmatched_ballots
from earlytally.audits.receipts import receipt_date_audit, reporting_gaps
from earlytally.audits.records import audit_sample, multiple_return_audit, record_funnel
from earlytally.audits.repairs import repaired_precinct_report
from earlytally.dashboard.archive import (
    backfill_daily_reports,
    backfill_precinct_reports,
)
from earlytally.dashboard.database import refresh_from_database
from earlytally.dashboard.editions import (
    publish_election_dashboards,
    publish_under_rules,
)
from earlytally.dashboard.maintained import refresh_from_maintained_list
from earlytally.dashboard.pages import publish_pinned_tables
from earlytally.dashboard.refresh import refresh_all
from earlytally.dashboard.tables import search_counties, search_precincts, select_county
from earlytally.dashboard.views import (
    pool_small_precincts,
    returned_vs_out,
    top_outstanding_precincts,
)
from earlytally.history.ballot_log import (
    ballot_status_history,
    county_report_as_known,
    outstanding_backlog,
)
from earlytally.history.drift import reconcile_log_with_snapshots
from earlytally.history.durations import (
    entry_lag_by_locality,
    mail_return_curve,
    status_transitions,
)
from earlytally.history.snapshots import (
    daily_restatements,
    snapshot_county_trend,
    snapshot_voter_diff,
)
from earlytally.history.voter_log import party_at_return_time, voter_update_impact
from earlytally.loading.ballot_list import (
    merge_ballot_changes,
    replace_elections_from_snapshot,
)
from earlytally.loading.exports import load_ballot_export
from earlytally.loading.gate import gate_snapshots
from earlytally.loading.stored_report import incremental_precinct_refresh
from earlytally.loading.validation import validate_inputs
from earlytally.loading.voter_file import upsert_voter_file, voter_master
from earlytally.models.forecast import forecast_final_returns
from earlytally.models.lean import impute_support_scores, unknown_party_model
from earlytally.models.nowcast import nowcast_daily_returns
from earlytally.models.propensity import early_vote_propensity, return_propensity
from earlytally.models.segments import precinct_segments
from earlytally.reports.cube import returns_cube
from earlytally.reports.daily import county_daily_trend, daily_report
from earlytally.reports.precincts import (
    county_report,
    precinct_report,
    precinct_report_collated,
    statewide_summary,
)
from earlytally.reports.reconcile import reconcile_reports
from earlytally.reports.records import (
    active_election,
    classified_ballots,
    resolved_ballots,
)
from earlytally.streaming.activity import stream_hourly_activity
from earlytally.streaming.alerts import stream_overdue_ballots, stream_second_returns
from earlytally.streaming.ballots import stream_daily_report, stream_resolved_ballots
from earlytally.streaming.exports import stream_export_ingest
from earlytally.streaming.reports import (
    stream_county_report_two_feeds,
    stream_precinct_report,
)
from earlytally.streaming.snapshots import refresh_on_snapshot

Job = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Job, ...]] = {
    "reports": (
        active_election,
        resolved_ballots,
        classified_ballots,
        precinct_report,
        county_report,
        statewide_summary,
        daily_report,
        reconcile_reports,
        county_daily_trend,
        returns_cube,
        precinct_report_collated,
    ),
    "dashboard": (
        refresh_all,
        refresh_from_database,
        refresh_from_maintained_list,
        publish_election_dashboards,
        publish_under_rules,
        backfill_precinct_reports,
        backfill_daily_reports,
        returned_vs_out,
        select_county,
        search_counties,
        search_precincts,
        publish_pinned_tables,
        pool_small_precincts,
        top_outstanding_precincts,
    ),
    "loading": (
        load_ballot_export,
        validate_inputs,
        voter_master,
        replace_elections_from_snapshot,
        merge_ballot_changes,
        upsert_voter_file,
        incremental_precinct_refresh,
        gate_snapshots,
    ),
    "streaming": (
        refresh_on_snapshot,
        stream_export_ingest,
        stream_resolved_ballots,
        stream_precinct_report,
        stream_daily_report,
        stream_county_report_two_feeds,
        stream_hourly_activity,
        stream_overdue_ballots,
        stream_second_returns,
    ),
    "analysis": (
        precinct_turnout,
        ongoing_return_rates,
        outstanding_voter_list,
        ballot_cure_cases,
        pace_vs_previous_election,
        return_milestones,
        voter_history,
        early_voter_cohorts,
        channel_switching,
        ongoing_list_churn,
        support_score_bands,
        party_threshold_sweep,
        voter_identity_clusters,
        person_level_returns,
        rake_returns,
        approx_distinct_voters,
        approx_election_overlap,
        approx_score_quantiles,
        approx_frequent_ids,
    ),
    "audits": (
        record_funnel,
        unmatched_ballots,
        join_fanout_audit,
        geography_mismatch_flows,
        multiple_return_audit,
        receipt_date_audit,
        locality_name_suggestions,
        precinct_crosswalk,
        reporting_gaps,
        precinct_return_anomalies,
        audit_sample,
        repaired_precinct_report,
    ),
    "history": (
        snapshot_voter_diff,
        snapshot_county_trend,
        daily_restatements,
        reconcile_log_with_snapshots,
        ballot_status_history,
        county_report_as_known,
        outstanding_backlog,
        mail_return_curve,
        entry_lag_by_locality,
        status_transitions,
        party_at_return_time,
        voter_update_impact,
    ),
    "models": (
        return_propensity,
        early_vote_propensity,
        unknown_party_model,
        impute_support_scores,
        forecast_final_returns,
        nowcast_daily_returns,
        precinct_segments,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
