"""Reports and streaming jobs that can be selected on the command line."""

from farehouse.models.cancellation import score_cancellation_risk
from farehouse.models.fare import predict_fares
from farehouse.models.segments import segment_customers
from farehouse.plans.typed import preview_upsert
from farehouse.quality import columns, deliveries, repeats, sketches, star, typed
from farehouse.reports import bookings, customers, locations
from farehouse.streaming import tables, totals
from farehouse.tables import (
    DIM_DRIVER,
    FACT_BOOKING,
    LOAD_RUNS,
    STAGED_RIDES,
    TYPED_RIDES,
)

# Maps each report name to its function and input tables.
REPORTS = {
    "cast-failures": (columns.report_cast_failures, STAGED_RIDES),
    "length-limits": (columns.check_lengths, STAGED_RIDES),
    "column-profile": (columns.profile_columns, STAGED_RIDES),
    "column-cardinality": (sketches.estimate_cardinality, STAGED_RIDES),
    "hot-keys": (sketches.find_hot_keys, STAGED_RIDES),
    "duplicate-ids": (repeats.count_duplicate_ids, STAGED_RIDES),
    "conflicting-versions": (repeats.find_conflicting_versions, STAGED_RIDES),
    "linked-customers": (repeats.link_customers, STAGED_RIDES),
    "load-audit": (repeats.audit_loads, STAGED_RIDES, LOAD_RUNS),
    "fan-out": (star.measure_fanout, STAGED_RIDES),
    "planned-changes": (preview_upsert, STAGED_RIDES, TYPED_RIDES),
    "constraints": (typed.check_constraints, TYPED_RIDES),
    "booking-rules": (typed.check_booking_rules, TYPED_RIDES),
    "fare-outliers": (typed.find_fare_outliers, TYPED_RIDES),
    "reconciliation": (typed.reconcile_with_facts, TYPED_RIDES, FACT_BOOKING),
    "daily-summary": (bookings.daily_summary, TYPED_RIDES),
    "revenue": (bookings.roll_up_revenue, TYPED_RIDES),
    "cancellation-reasons": (bookings.count_cancellation_reasons, TYPED_RIDES),
    "quantiles": (bookings.estimate_quantiles, TYPED_RIDES),
    "by-driver": (bookings.report_by_driver, FACT_BOOKING, DIM_DRIVER),
    "retention": (customers.cohort_retention, TYPED_RIDES),
    "rebookings": (customers.link_rebookings, TYPED_RIDES),
    "active-customers": (customers.estimate_active_customers, TYPED_RIDES),
    "segments": (segment_customers, TYPED_RIDES),
    "top-routes": (locations.busiest_routes, TYPED_RIDES),
    "location-flow": (locations.rank_by_flow, TYPED_RIDES),
    "location-spellings": (locations.map_spellings, TYPED_RIDES),
}

DELIVERY_VIEWS = {
    "preview": deliveries.preview_files,
    "types": deliveries.infer_column_types,
    "malformed": deliveries.malformed_records,
}

SCORES = {"cancellation-risk": score_cancellation_risk, "expected-fare": predict_fares}

STREAMS = {
    "typed-upsert": tables.start_typed_upsert,
    "repeat-filter": tables.start_repeat_filter,
    "customer-dimension": tables.start_customer_dimension,
    "fact-append": tables.start_fact_append,
    "quality-monitor": totals.start_quality_monitor,
    "hourly-totals": totals.start_hourly_totals,
}
