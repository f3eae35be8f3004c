"""Reference SQL (DuckDB dialect) stating what the exploration and merge jobs
return, over views named after the assay tables. Tests run these in DuckDB and
compare with the Spark results."""

# The 28 averaged columns of the merged cells, in table order (is_border_cell as 1/0).
FEATURE_COLUMNS = (
    "nuclei_area", "nuclei_area_bbox", "nuclei_area_convex", "nuclei_solidity", "nuclei_eccentricity",
    "nuclei_euler_number", "nuclei_inertia_tensor_eigvals_0", "nuclei_inertia_tensor_eigvals_1",
    "nuclei_dapi_mean_int", "nuclei_dapi_sum_int", "nuclei_dapi_max_mean_ratio", "cell_area", "cell_area_filled",
    "cell_perimeter", "cell_solidity", "cell_extent", "membrane_area", "membrane_solidity",
    "cell_cldn4_af750_mean_int", "cell_cldn4_af750_sum_int", "membrane_cldn4_af750_mean_int",
    "membrane_zo1_af568_mean_int", "membrane_zo1_af568_max_mean_ratio", "cell_cellmask_af647_mean_int",
    "organoid_area", "organoid_eccentricity", "pixel_size_um", "is_border_cell",
)

_MEANS = ", ".join(
    f"avg(CAST({c} AS INTEGER)) AS {c}" if c == "is_border_cell" else f"avg({c}) AS {c}" for c in FEATURE_COLUMNS
)

INPUT_FILES_SQL = """
SELECT f.experiment_id, f.file_path, f.arrived_at, f.header
FROM csv_files f JOIN experiments e ON e.experiment_id = f.experiment_id
WHERE e.conditions_file IS NOT NULL
  AND starts_with(f.file_path, 'raw_data/' || f.experiment_id || '/')
  AND strpos(substr(f.file_path, length('raw_data/' || f.experiment_id || '/') + 1), '/') = 0
  AND ends_with(f.file_path, '.csv')
  AND length(f.file_path) - length('raw_data/' || f.experiment_id || '/') > 4
"""

CELLS_SQL = f"""
WITH files AS ({INPUT_FILES_SQL})
SELECT m.*, p.condition, p.group_number, p.donor_id, p.comment
FROM measurements m
LEFT JOIN plate_maps p ON p.experiment_id = m.experiment_id AND p.well_id = m.well_id
WHERE (m.experiment_id, m.file_path) IN (SELECT experiment_id, file_path FROM files)
"""

BACKGROUND_FILTERED_SQL = f"SELECT * FROM ({CELLS_SQL}) WHERE organoid <> 0"

FILTER_DONORS_GROUP_SQL = f"""
SELECT * FROM ({BACKGROUND_FILTERED_SQL})
WHERE CAST(donor_id AS VARCHAR) IN ('1', '2', '3') AND group_number = '1'
"""

WELL_MEANS_SQL = f"""
SELECT donor_id, well_id, condition, {_MEANS}
FROM ({BACKGROUND_FILTERED_SQL}) GROUP BY donor_id, well_id, condition
"""

WELL_MEANS_BY_EXPERIMENT_SQL = f"""
SELECT experiment_id, donor_id, well_id, condition, {_MEANS}
FROM ({BACKGROUND_FILTERED_SQL}) GROUP BY experiment_id, donor_id, well_id, condition
"""

ORGANOID_MEANS_SQL = f"""
SELECT well_id, unique_organoid_id, condition, donor_id, {_MEANS}
FROM (SELECT *, CAST(multiposition_id AS VARCHAR) || '_' || CAST(organoid AS VARCHAR) AS unique_organoid_id
      FROM ({BACKGROUND_FILTERED_SQL}))
GROUP BY well_id, unique_organoid_id, condition, donor_id
"""

COUNTS_PER_WELL_SQL = f"""
SELECT well_id, count(*) AS total_cell_nr,
       count(DISTINCT oid) + max(CASE WHEN oid IS NULL THEN 1 ELSE 0 END) AS organoid_count
FROM (SELECT well_id, CAST(multiposition_id AS VARCHAR) || '_' || CAST(organoid AS VARCHAR) AS oid
      FROM ({BACKGROUND_FILTERED_SQL}))
GROUP BY well_id
"""

WELL_PROFILE_SQL = f"""
SELECT experiment_id, well_id, condition, donor_id, count(*) AS cells,
       count(DISTINCT CASE WHEN multiposition_id IS NOT NULL AND organoid IS NOT NULL
                      THEN (multiposition_id, organoid) END) AS organoids,
       {_MEANS}
FROM ({BACKGROUND_FILTERED_SQL}) GROUP BY experiment_id, well_id, condition, donor_id
"""

PLATE_QC_REPORT_SQL = f"""
SELECT experiment_id, well_id, count(*) AS rows,
       count(*) FILTER (WHERE organoid = 0) AS background_rows,
       count(*) FILTER (WHERE organoid IS NULL) AS null_organoid_rows,
       count(*) FILTER (WHERE {' OR '.join(f'coalesce(isnan({c}), false)' for c in FEATURE_COLUMNS if c not in ('nuclei_euler_number', 'is_border_cell'))}) AS nan_rows,
       count(*) FILTER (WHERE condition IS NULL) AS unmapped_rows
FROM ({CELLS_SQL}) GROUP BY experiment_id, well_id
"""

DONOR_CONDITION_SUMMARY_SQL = f"""
SELECT donor_id, condition, count(*) AS cells,
       count(DISTINCT CASE WHEN well_id IS NOT NULL THEN (experiment_id, well_id) END) AS wells,
       count(DISTINCT CASE WHEN multiposition_id IS NOT NULL AND organoid IS NOT NULL
                      THEN (experiment_id, multiposition_id, organoid) END) AS organoids,
       count(DISTINCT experiment_id) AS experiments
FROM ({BACKGROUND_FILTERED_SQL}) GROUP BY donor_id, condition
"""

UNIQUE_VALUES_SQL = f"""
WITH c AS ({CELLS_SQL}),
v AS (SELECT DISTINCT 'donor_id' AS column_name, CAST(donor_id AS VARCHAR) AS value FROM c WHERE donor_id IS NOT NULL
      UNION ALL
      SELECT DISTINCT 'group_number', group_number FROM c WHERE group_number IS NOT NULL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM v
"""

PRESENT_CONDITIONS_SQL = f"SELECT DISTINCT condition FROM ({BACKGROUND_FILTERED_SQL}) WHERE condition IS NOT NULL"

CONDITION_ORDER_BY_GROUP_SQL = f"""
WITH t AS (SELECT DISTINCT group_number, well_id, condition FROM ({BACKGROUND_FILTERED_SQL})
           WHERE group_number IS NOT NULL AND condition IS NOT NULL),
f AS (SELECT group_number, condition, max(CASE WHEN well_id IS NULL THEN 1 ELSE 0 END) AS null_well,
             min(well_id) AS first_well FROM t GROUP BY group_number, condition)
SELECT group_number, condition,
       CAST(row_number() OVER (PARTITION BY group_number
            ORDER BY null_well DESC, first_well COLLATE "C", condition COLLATE "C") AS INTEGER) AS position
FROM f
"""

HUE_ORDER_GROUP_SQL = f"""
WITH o AS ({CONDITION_ORDER_BY_GROUP_SQL}), p AS ({PRESENT_CONDITIONS_SQL})
SELECT condition, CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS position
FROM o WHERE group_number = '1' AND condition IN (SELECT condition FROM p)
"""

HUE_ORDER_GLOBAL_SQL = f"""
WITH o AS ({CONDITION_ORDER_BY_GROUP_SQL}), p AS ({PRESENT_CONDITIONS_SQL}),
firsts AS (SELECT condition, min(group_number COLLATE "C") AS g FROM o WHERE condition IN (SELECT condition FROM p) GROUP BY condition),
pos AS (SELECT f.condition, f.g, min(o.position) AS gp FROM firsts f JOIN o ON o.condition = f.condition AND o.group_number = f.g
        GROUP BY f.condition, f.g)
SELECT p.condition, CAST(row_number() OVER (ORDER BY pos.g IS NULL, pos.g COLLATE "C", pos.gp, p.condition COLLATE "C") AS INTEGER) AS position
FROM p LEFT JOIN pos ON pos.condition = p.condition
"""

PLATE_POSITION_SQL = f"""
SELECT well_id,
       CASE WHEN regexp_matches(well_id, '^[A-H]') THEN substr(well_id, 1, 1) END AS plate_row,
       CASE WHEN regexp_matches(well_id, '^[A-H][0-9]{{1,2}}$') THEN CAST(substr(well_id, 2) AS INTEGER) END AS plate_col
FROM (SELECT DISTINCT well_id FROM ({CELLS_SQL}) WHERE well_id IS NOT NULL)
"""

HISTOGRAM_SQL = f"""
WITH v AS (SELECT cell_area AS x FROM ({BACKGROUND_FILTERED_SQL}) WHERE cell_area IS NOT NULL AND NOT isnan(cell_area)),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 100)) AS INTEGER), 99) AS bin FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(s.bin AS INTEGER) AS bin, lo + s.bin * ((hi - lo) / 100) AS bin_lo,
       lo + s.bin * ((hi - lo) / 100) + (hi - lo) / 100 AS bin_hi, coalesce(c.n, 0) AS count
FROM (SELECT unnest(range(0, 100)) AS bin) s CROSS JOIN r LEFT JOIN c ON c.bin = s.bin
"""

HISTOGRAM_BY_DONOR_SQL = f"""
WITH v AS (SELECT CAST(donor_id AS VARCHAR) AS donor_id, cell_area AS x FROM ({BACKGROUND_FILTERED_SQL})
           WHERE CAST(donor_id AS VARCHAR) IN ('1', '2', '3') AND cell_area IS NOT NULL AND NOT isnan(cell_area)),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT donor_id, least(CAST(floor((x - lo) / ((hi - lo) / 100)) AS INTEGER), 99) AS bin FROM v, r),
c AS (SELECT donor_id, bin, count(*) AS n FROM b GROUP BY donor_id, bin),
d AS (SELECT DISTINCT donor_id FROM v)
SELECT d.donor_id, CAST(s.bin AS INTEGER) AS bin, lo + s.bin * ((hi - lo) / 100) AS bin_lo,
       lo + s.bin * ((hi - lo) / 100) + (hi - lo) / 100 AS bin_hi, coalesce(c.n, 0) AS count
FROM d CROSS JOIN (SELECT unnest(range(0, 100)) AS bin) s CROSS JOIN r
LEFT JOIN c ON c.bin = s.bin AND c.donor_id = d.donor_id
"""

_KDE_TEMPLATE = """
WITH v AS ({rows}),
s AS (SELECT condition, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v GROUP BY condition
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
p AS (SELECT condition, n, sd * pow(n, -0.2) AS h, lo - {cut} * sd * pow(n, -0.2) AS x0,
             (hi + {cut} * sd * pow(n, -0.2) - (lo - {cut} * sd * pow(n, -0.2))) / {last} AS dx FROM s),
g AS (SELECT p.*, i, x0 + i * dx AS gx FROM p, (SELECT unnest(range(0, {grid})) AS i))
SELECT g.condition, CAST(g.i AS INTEGER) AS i, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.condition = g.condition
GROUP BY g.condition, g.i, g.gx, g.n, g.h
"""

_WELL_CURVE_ROWS = f"""SELECT condition, nuclei_dapi_mean_int AS x FROM ({WELL_MEANS_SQL})
WHERE condition IS NOT NULL AND nuclei_dapi_mean_int IS NOT NULL AND NOT isnan(nuclei_dapi_mean_int)"""

KDE_BY_CONDITION_SQL = _KDE_TEMPLATE.format(rows=_WELL_CURVE_ROWS, cut=3, grid=200, last=199)

VIOLIN_DENSITY_SQL = _KDE_TEMPLATE.format(rows=_WELL_CURVE_ROWS, cut=2, grid=100, last=99)

VIOLIN_STATS_SQL = f"""
WITH v AS ({_WELL_CURVE_ROWS}),
q AS (SELECT condition, count(*) AS n, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3, max(x) AS max FROM v GROUP BY condition)
SELECT q.condition, q.n, q.min, q.q1, q.median, q.q3, q.max,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
FROM q JOIN v ON v.condition = q.condition
GROUP BY q.condition, q.n, q.min, q.q1, q.median, q.q3, q.max
"""

SCATTER_POINTS_SQL = f"""
SELECT CAST(donor_id AS VARCHAR) AS donor_id, condition, cell_area AS x, nuclei_dapi_mean_int AS y
FROM ({WELL_MEANS_SQL})
WHERE cell_area IS NOT NULL AND NOT isnan(cell_area) AND nuclei_dapi_mean_int IS NOT NULL AND NOT isnan(nuclei_dapi_mean_int)
"""

DISCOVER_EXPERIMENTS_SQL = """
WITH n AS (SELECT experiment_id, count(*) AS c FROM csv_files
           WHERE starts_with(file_path, 'raw_data/' || experiment_id || '/')
             AND strpos(substr(file_path, length('raw_data/' || experiment_id || '/') + 1), '/') = 0
             AND ends_with(file_path, '.csv')
             AND length(file_path) - length('raw_data/' || experiment_id || '/') > 4
           GROUP BY experiment_id)
SELECT e.experiment_id, e.conditions_file IS NOT NULL AS has_conditions, coalesce(n.c, 0) AS csv_files_count,
       CASE WHEN e.conditions_file IS NULL THEN 'no_conditions' WHEN coalesce(n.c, 0) = 0 THEN 'no_csv' ELSE 'ok' END AS status
FROM experiments e LEFT JOIN n ON n.experiment_id = e.experiment_id
"""

INGEST_AUDIT_SQL = f"""
WITH files AS ({INPUT_FILES_SQL}),
inp AS (SELECT * FROM measurements WHERE (experiment_id, file_path) IN (SELECT experiment_id, file_path FROM files)),
merged AS ({CELLS_SQL}),
a AS (SELECT experiment_id, count(*) AS input_rows,
             count(DISTINCT well_id) + max(CASE WHEN well_id IS NULL THEN 1 ELSE 0 END) AS wells_before FROM inp GROUP BY experiment_id),
b AS (SELECT experiment_id, count(*) AS merged_rows, count(*) FILTER (WHERE condition IS NULL) AS rows_without_condition,
             count(DISTINCT well_id) + max(CASE WHEN well_id IS NULL THEN 1 ELSE 0 END) AS wells_after FROM merged GROUP BY experiment_id)
SELECT f.experiment_id, coalesce(a.input_rows, 0) AS input_rows, coalesce(b.merged_rows, 0) AS merged_rows,
       coalesce(b.rows_without_condition, 0) AS rows_without_condition,
       coalesce(a.wells_before, 0) AS wells_before, coalesce(b.wells_after, 0) AS wells_after
FROM (SELECT DISTINCT experiment_id FROM files) f
LEFT JOIN a ON a.experiment_id = f.experiment_id LEFT JOIN b ON b.experiment_id = f.experiment_id
"""

LATE_FILE_REPORT_SQL = f"""
SELECT f.file_path, f.experiment_id, f.arrived_at,
       (epoch_us(f.arrived_at) - epoch_us(e.imaged_at)) / 3600e6 AS delay_hours
FROM ({INPUT_FILES_SQL}) f JOIN experiments e ON e.experiment_id = f.experiment_id
WHERE f.arrived_at > e.imaged_at + INTERVAL 24 HOUR
"""

PLATE_MAP_VALIDATION_SQL = """
WITH w AS (SELECT experiment_id, well_id, count(*) AS n, count(*) FILTER (WHERE condition IS NULL) AS nc
           FROM plate_maps GROUP BY experiment_id, well_id),
grid AS (SELECT r || lpad(CAST(c AS VARCHAR), 2, '0') AS well_id
         FROM (SELECT unnest(['A','B','C','D','E','F','G','H']) AS r), (SELECT unnest(range(1, 13)) AS c))
SELECT experiment_id, well_id, 'duplicate' AS problem FROM w WHERE n > 1
UNION ALL
SELECT experiment_id, well_id, 'invalid_name' FROM w WHERE well_id IS NULL OR NOT regexp_matches(well_id, '^[A-H](0[1-9]|1[0-2])$')
UNION ALL
SELECT experiment_id, well_id, 'null_condition' FROM w WHERE nc > 0
UNION ALL
SELECT e.experiment_id, g.well_id, 'missing'
FROM (SELECT DISTINCT experiment_id FROM plate_maps) e CROSS JOIN grid g
WHERE NOT EXISTS (SELECT 1 FROM plate_maps p WHERE p.experiment_id = e.experiment_id AND p.well_id = g.well_id)
"""
