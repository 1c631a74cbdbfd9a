"""Registry of the jobs available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from offblock.models import (
    anomalies,
    arrival_delay,
    cancel_causes,
    clusters,
    effects,
    timetable_risk,
)
from offblock.plans import (
    band_views,
    comparisons,
    deliveries,
    distributions,
    estimates,
    history,
    maintenance,
    network,
    preparation,
    quality,
    rankings,
    reports,
    rotations,
    summaries,
    timetable,
    trends,
)
from offblock.streaming import corrections, disruptions, ingestion, live_reports

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        preparation.clean_flight_files,
        preparation.sample_flight_files,
        preparation.replicate_flight_files,
        preparation.clean_keep_cancelled,
        preparation.repair_flight_codes,
        preparation.parse_flight_lines,
        preparation.sample_by_record_key,
        preparation.latest_flight_records,
        reports.carrier_origin_text_report,
        reports.origin_month_band_report,
        reports.origin_month_table_report,
        reports.report_size_sweep,
        reports.run_flight_reports,
        quality.infer_source_schema,
        quality.cleaning_loss_audit,
        quality.delay_cause_audit,
        quality.validate_flight_records,
        quality.profile_flight_columns,
        quality.reconcile_reports,
        quality.audit_prepared_copies,
        deliveries.audit_flight_files,
        deliveries.delivery_lag_percentiles,
        summaries.carrier_origin_summary,
        summaries.route_summary,
        summaries.summary_cube,
        band_views.arrival_band_histogram,
        band_views.band_transitions,
        band_views.state_carrier_group_bands,
        band_views.departure_hour_bands,
        band_views.events_value_bands,
        rankings.cancel_code_ranking,
        rankings.cancel_cause_margins,
        rankings.cancel_cause_picks,
        rankings.top_disruption_causes,
        rankings.carrier_airport_benchmark,
        rankings.worst_airports_by_month,
        rankings.longest_delays,
        comparisons.sql_carrier_head_to_head,
        comparisons.explain_late_rate_change,
        comparisons.airports_disrupted_together,
        trends.carrier_origin_month_trend,
        trends.route_service_seasons,
        trends.chronic_late_services,
        trends.rolling_airport_rates,
        distributions.lateness_percentiles,
        distributions.block_time_overruns,
        distributions.route_delay_outliers,
        estimates.approx_delay_percentiles,
        estimates.approx_distinct_services,
        estimates.sampled_carrier_estimates,
        estimates.sample_bias_audit,
        timetable.departure_congestion,
        timetable.taxi_queue_peaks,
        timetable.missed_connections,
        timetable.rebooking_wait,
        timetable.knock_on_delay_chains,
        rotations.aircraft_rotation_delays,
        network.airport_importance,
        network.daily_network_components,
        network.fewest_legs,
        network.earliest_arrivals,
        maintenance.merge_flight_changes,
        maintenance.refresh_band_report,
        maintenance.incremental_flight_load,
        history.flight_record_history,
        ingestion.stream_clean_flights,
        live_reports.stream_carrier_origin_summary,
        live_reports.stream_origin_month_bands,
        live_reports.stream_daily_carrier_status,
        disruptions.stream_airport_delay_windows,
        disruptions.stream_cancellation_waves,
        corrections.stream_change_impact,
        timetable_risk.predict_late_arrival,
        timetable_risk.predict_cancellation,
        timetable_risk.forecast_delayed_departures,
        arrival_delay.predict_arrival_delay,
        cancel_causes.infer_missing_cancel_codes,
        effects.carrier_airport_effects,
        clusters.cluster_airport_months,
        anomalies.detect_unusual_airport_days,
    )
}
