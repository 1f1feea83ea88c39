"""Whole jobs, from their tables to their results, against DuckDB."""

from __future__ import annotations

import pytest
from clickflow.plans import over_tables


def test_load_audit_adds_up(spark, odd_folder):
    audit = over_tables.backlog_load_audit(spark, odd_folder).collect()
    total = lambda name: sum(r[name] for r in audit)
    assert total("loaded") == over_tables.history_load(spark, odd_folder).count() > 0
    assert total("rejected") == over_tables.rejected_messages(spark, odd_folder).count() > 0
    assert all(r.messages == r.rejected + r.repeated + r.already_stored + r.loaded for r in audit)
