"""The report's boundary cases on a hand-built night log."""

import json

import pytest

from cometlens.operators import aggregates, selection
from tests.frames import golden_tables

URL = "https://example.org/b"


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def pairs(df, key, value):
    return sorted((r[key], r[value]) for r in df.collect())


def test_comet_rule(tables):
    targets, *_ = tables
    assert sorted(r.objid for r in selection.comet_catalogue(targets).collect()) == [1, 2, 3, 5, 8]


def test_magnitude_bins_and_total(tables):
    targets, nights, det, _ = tables
    cov = aggregates.magnitude_coverage(det, targets, nights).collect()
    by = {(r.nightid, r.bin_order): r.comets for r in cov}
    assert [by[(20, i)] for i in range(1, 5)] == [0, 1, 1, 1]
    assert [by[(30, i)] for i in range(1, 5)] == [0, 0, 0, 0]
    total = {r.nightid: r.n for r in aggregates.comet_total(det, targets).collect()}
    assert total[20] == 4 and 30 not in total
