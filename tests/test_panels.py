"""The combined scatter exploration holds what its single queries give."""

import os

import pytest

from wellspark.plans import explore


def test_scatter_panels_equal_their_parts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    panels = explore.explore_scatter_panels(spark, folder).collect()
    part = lambda name: [r for r in panels if r["view"] == name]
    text = lambda rows: sorted(map(repr, rows))
    bins = explore.histogram_by_donor(spark, folder).collect()
    assert text((r["donor_id"], r["i"], int(r["y"])) for r in part("histogram")) == text((r["donor_id"], r["bin"], r["count"]) for r in bins)
    points = explore.scatter_points(spark, folder).collect()
    assert text((r["donor_id"], r["condition"]) for r in part("scatter")) == text((r["donor_id"], r["condition"]) for r in points)
    assert sum(r["x"] * r["y"] for r in part("scatter")) == pytest.approx(sum(r["x"] * r["y"] for r in points))
    medians = {(r["axis"], r["condition"]): r["median"] for r in explore.scatter_marginals(spark, folder).collect()}
    assert {(r["panel"], r["condition"]): r["y"] for r in part("marginal") if r["measure"] == "median"} == pytest.approx(medians)
    density = {(r["axis"], r["condition"], r["i"]): r["density"] for r in explore.joint_density(spark, folder).collect()}
    assert {(r["panel"], r["condition"], r["i"]): r["y"] for r in part("density")} == pytest.approx(density)
