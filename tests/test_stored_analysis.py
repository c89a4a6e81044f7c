"""Reports from stored tables equal those of the raw sheet for accepted samples; lineage shares by brute force."""

from __future__ import annotations

import statistics

import pytest

from cellcohort.plans import panel, summary
from cellcohort.sources.tables import population_panel


def test_lineage_comparison_by_brute_force(spark, sf0001):
    lineage = {r["population"]: r["lineage"] for r in population_panel(spark, sf0001).collect()}
    arms = {r["sample"]: r["response"] for r in summary.responder_cohort_rows(spark, sf0001).collect()}
    sums, totals = {}, {}
    for r in panel.panel_frequency_summary(spark, sf0001).collect():
        if r["sample"] in arms and r["population"] in lineage:
            counts = sums.setdefault((lineage[r["population"]], r["sample"]), [])
            counts += [] if r["count"] is None else [r["count"]]
            totals[r["sample"]] = r["total_count"]
    found = {r["lineage"]: r for r in panel.comparison_by_lineage(spark, sf0001).collect()}
    assert set(found) == {kind for kind, _ in sums}
    for kind, row in found.items():
        shares = {"yes": [], "no": []}
        sizes = {"yes": 0, "no": 0}
        for (k, sample), counts in sums.items():
            if k == kind:
                sizes[arms[sample]] += 1
                if counts and totals[sample]:
                    shares[arms[sample]].append(round(100 * sum(counts) / totals[sample], 6))
        assert (row["n_responders"], row["n_non_responders"]) == (sizes["yes"], sizes["no"])
        assert row["median_percentage_responders"] == pytest.approx(statistics.median(shares["yes"]), abs=2e-6)
        assert row["mean_percentage_non_responders"] == pytest.approx(statistics.mean(shares["no"]), abs=2e-6)
        if sum(sizes.values()) == sum(map(len, shares.values())):
            u = sum((a > b) + (a == b) / 2 for a in shares["yes"] for b in shares["no"])
            assert row["mann_whitney_u"] == u
        else:
            assert row["mann_whitney_u"] is None
