"""Tests for model dependency order and refresh validation, with helpers for checking daily runs."""

from datetime import date

import pytest
from earnmark.operators.calendar import Calendar
from earnmark.plans import months
from earnmark.plans.models import ALL_TABLES, MODELS
from earnmark.plans.refresh import refresh
from earnmark.sources.store import Store, create_working_copy
from tests.support import (
    to_multiset,
    connect_duckdb,
)

CALENDAR = Calendar(date(2024, 5, 1), date(2024, 5, 3))


def collect_totals(store: Store):
    rows = store.read("total_commission_per_source").collect()
    return to_multiset((row.date.day, *row[1:]) for row in rows)


def assert_matches_full_rebuild(store: Store, calendar: Calendar) -> None:
    rebuilt_store = create_working_copy(store)
    refresh(rebuilt_store, calendar=calendar)
    for name in ALL_TABLES:
        assert to_multiset(store.read(name)) == to_multiset(
            rebuilt_store.read(name)
        ), name


def test_models_are_in_topological_order():
    for index, model in enumerate(MODELS.values()):
        assert not set(model.inputs) & set(list(MODELS)[index:])


def test_refresh_rejects_unknown_table(store):
    with pytest.raises(ValueError, match="not a model table: totals"):
        refresh(store, ["totals"])
