"""Summary and hygiene jobs agree with DuckDB statements on the sample tables."""

import pytest

from cometlens import jobs
from cometlens.operators import images


def test_approx_counts_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    approx = {r.nightid: r.n for r in jobs.approx_comet_total(spark, root).collect()}
    exact = {r.nightid: r.n for r in jobs.comet_total(spark, root).collect()}
    assert set(approx) - {None} == set(exact)
    for n, v in exact.items():
        assert approx[n] == v if v < 100 else abs(approx[n] - v) <= max(1, 0.05 * v)
    assert approx[None] >= max(exact.values())


def test_quantiles_within_rank_tolerance(spark, data_dir):
    from cometlens.operators.aggregates import gated_comets
    from cometlens.sources.tables import Tables

    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    values = {}
    for r in gated_comets(t.detections, t.targets).filter("vmag is not null").collect():
        values.setdefault(r.nightid, []).append(r.vmag)
    for r in jobs.vmag_quantiles(spark, root).collect():
        v = sorted(values[r.nightid])
        n = len(v)
        for p, q in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert any(abs(k - p * n) <= max(1, 0.01 * n) for k in ranks)
