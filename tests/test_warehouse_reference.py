"""Staging and keying jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from armazem.plans import warehouse as W
from armazem.plans.sql import reference_sql
from oracle import assert_same, duck

CASES = {
    "attribute_hash": W.attribute_hash,
    "surrogate_keys": W.surrogate_keys,
    "scd2_changes": W.scd2_changes,
    "resolve_fact_keys": W.resolve_fact_keys,
    "new_facts": W.new_facts,
    "unmatched_sales": W.unmatched_sales,
    "enforce_constraints": W.enforce_constraints,
    "staging_validation": W.staging_validation,
    "log_retention": W.log_retention,
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_same(CASES[name](spark, base), duck(base), reference_sql(name))
