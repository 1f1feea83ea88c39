"""Session reports against their DuckDB reference queries."""

from __future__ import annotations

import pytest

from clickflow.operators import sessions
from clickflow.operators.events import stored_events
from clickflow.sources.tables import shop_events
from tests.compare import assert_same

CASES = {
    "session_summary": (sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    "session_outcomes": (sessions.session_outcomes, sessions.SESSION_OUTCOMES_SQL),
    "session_integrity_check": (sessions.session_integrity_check, sessions.SESSION_INTEGRITY_CHECK_SQL),
    "time_to_purchase": (sessions.time_to_purchase, sessions.TIME_TO_PURCHASE_SQL),
    "gap_sessions": (sessions.gap_sessions, sessions.GAP_SESSIONS_SQL),
    "segment_device_conversion": (sessions.segment_device_conversion, sessions.SEGMENT_DEVICE_CONVERSION_SQL),
    "referrer_conversion": (sessions.referrer_conversion, sessions.REFERRER_CONVERSION_SQL),
    "checkout_abandonment_report": (sessions.checkout_abandonment_report,
                                    sessions.CHECKOUT_ABANDONMENT_REPORT_SQL),
    "checkout_shipping_conversion": (sessions.checkout_shipping_conversion,
                                     sessions.CHECKOUT_SHIPPING_CONVERSION_SQL),
    "session_entry_paths": (sessions.session_entry_paths, sessions.SESSION_ENTRY_PATHS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, name):
    build, sql = CASES[name]
    assert_same(build(stored_events(shop_events(spark, sf001))), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, odd_folder, name):
    build, sql = CASES[name]
    assert_same(build(stored_events(shop_events(spark, odd_folder))), odd_folder, sql)
