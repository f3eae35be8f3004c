"""Jobs compared with their reference SQL run in DuckDB, on the regular tables
and on the odd copy (nulls, repeated rows and keys)."""

import os

import pytest

from compare import assert_matches_sql, data_dir
from wellspark.plans import explore, explore_sql, ingest

CASES = [
    (explore.filter_background, explore_sql.BACKGROUND_FILTERED_SQL),
    (explore.filter_donors_and_group, explore_sql.FILTER_DONORS_GROUP_SQL),
    (explore.well_means, explore_sql.WELL_MEANS_SQL),
    (explore.well_means_by_experiment, explore_sql.WELL_MEANS_BY_EXPERIMENT_SQL),
    (explore.organoid_means, explore_sql.ORGANOID_MEANS_SQL),
    (explore.counts_per_well, explore_sql.COUNTS_PER_WELL_SQL),
    (explore.well_profile, explore_sql.WELL_PROFILE_SQL),
    (explore.plate_qc_report, explore_sql.PLATE_QC_REPORT_SQL),
    (explore.donor_condition_summary, explore_sql.DONOR_CONDITION_SUMMARY_SQL),
    (explore.unique_values, explore_sql.UNIQUE_VALUES_SQL),
    (explore.present_conditions, explore_sql.PRESENT_CONDITIONS_SQL),
    (explore.condition_order_by_group, explore_sql.CONDITION_ORDER_BY_GROUP_SQL),
    (explore.hue_order_group, explore_sql.HUE_ORDER_GROUP_SQL),
    (explore.hue_order_global, explore_sql.HUE_ORDER_GLOBAL_SQL),
    (explore.plate_position, explore_sql.PLATE_POSITION_SQL),
    (explore.histogram, explore_sql.HISTOGRAM_SQL),
    (explore.histogram_by_donor, explore_sql.HISTOGRAM_BY_DONOR_SQL),
    (explore.kde_by_condition, explore_sql.KDE_BY_CONDITION_SQL),
    (explore.violin_density, explore_sql.VIOLIN_DENSITY_SQL),
    (explore.violin_stats, explore_sql.VIOLIN_STATS_SQL),
    (explore.scatter_points, explore_sql.SCATTER_POINTS_SQL),
    (ingest.run_discover_experiments, explore_sql.DISCOVER_EXPERIMENTS_SQL),
    (ingest.run_ingest_audit, explore_sql.INGEST_AUDIT_SQL),
    (ingest.run_late_file_report, explore_sql.LATE_FILE_REPORT_SQL),
    (ingest.run_plate_map_validation, explore_sql.PLATE_MAP_VALIDATION_SQL),
    (ingest.run_ingest, explore_sql.CELLS_SQL),
]

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql, rel=1e-7, abs_tol=1e-9)
