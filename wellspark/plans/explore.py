"""Exploration jobs over the merged cells: filters, level means, counts, orders,
plate grids, samples and the data behind every chart.

Each job reads the raw tables of ``folder`` and merges them on the fly; on a
cluster the same operators run on the stored cells table (see ``read_store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.names import DEFAULT_LEARNING_FEATURES, EXCLUDED_KEYWORDS, FEATURE_KEYWORDS, numeric_feature_columns, select_by_words
from wellspark.operators import aggregate as agg
from wellspark.operators import distribution as dist
from wellspark.operators import order as order_ops
from wellspark.operators import plate as plate_ops
from wellspark.operators import sample as sample_ops
from wellspark.operators.filters import drop_background, drop_missing, filter_donors_group, filter_donors
from wellspark.operators.merge import merge_cells
from wellspark.sources.tables import AssayTables, read_table

# Parameters of the exploration job's default views.
DEFAULT_DONORS = ("1", "2", "3")
DEFAULT_GROUP = "1"
HISTOGRAM_FEATURE = "cell_area"
CURVE_FEATURE = "nuclei_dapi_mean_int"
SCATTER_X = "cell_area"
SCATTER_Y = "nuclei_dapi_mean_int"
BINNED_FEATURE = "cell_area"
# The five density panels: name, feature, aggregation level.
DENSITY_PANELS = (
    ("signal", "membrane_cldn4_af750_mean_int", "well"),
    ("nuclei", "nuclei_area", "well"),
    ("organoid", "organoid_area", "organoid"),
    ("cell", "cell_area", "single_cell"),
    ("membrane", "membrane_area", "single_cell"),
)


def cells(spark: SparkSession, folder: str) -> DataFrame:
    """The merged cells table built from the raw tables of ``folder``."""
    t = AssayTables.load(spark, folder)
    return merge_cells(t.measurements, t.plate_maps, t.experiments, t.csv_files)


def background_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return drop_background(cells(spark, folder))


def filter_background(spark: SparkSession, folder: str) -> DataFrame:
    """Cells inside organoids, all columns unchanged."""
    return background_filtered(spark, folder)


def filter_donors_and_group(spark: SparkSession, folder: str) -> DataFrame:
    """Background-filtered cells of donors 1-3 in treatment group 1."""
    return filter_donors_group(background_filtered(spark, folder), list(DEFAULT_DONORS), DEFAULT_GROUP)


def well_means(spark: SparkSession, folder: str) -> DataFrame:
    """Feature means per (donor, well, condition), experiments pooled."""
    return agg.well_means(background_filtered(spark, folder))


def well_means_by_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Feature means per (experiment, donor, well, condition)."""
    return agg.well_means(background_filtered(spark, folder), by_experiment=True)


def organoid_means(spark: SparkSession, folder: str) -> DataFrame:
    """Feature means per organoid (imaging position and organoid number) and well."""
    return agg.organoid_means(background_filtered(spark, folder))


def counts_per_well(spark: SparkSession, folder: str) -> DataFrame:
    return agg.counts_per_well(background_filtered(spark, folder))


def approx_counts_per_well(spark: SparkSession, folder: str) -> DataFrame:
    return agg.approx_counts_per_well(background_filtered(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return agg.column_profile(cells(spark, folder))


def unique_values(spark: SparkSession, folder: str) -> DataFrame:
    return agg.unique_values(cells(spark, folder))


def present_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return agg.present_conditions(background_filtered(spark, folder))


def well_profile(spark: SparkSession, folder: str) -> DataFrame:
    return agg.well_profile(background_filtered(spark, folder))


def plate_qc_report(spark: SparkSession, folder: str) -> DataFrame:
    return agg.plate_qc_report(cells(spark, folder))


def donor_condition_summary(spark: SparkSession, folder: str) -> DataFrame:
    return agg.donor_condition_summary(background_filtered(spark, folder))


def numeric_feature_columns_table(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric feature columns of the cells in table order; the first twelve are selected."""
    names = numeric_feature_columns(cells(spark, folder).schema)
    k = min(DEFAULT_LEARNING_FEATURES, len(names))
    rows = [(n, i + 1, i < k) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "column_name string, position int, selected boolean")


def feature_keyword_select(spark: SparkSession, folder: str) -> DataFrame:
    """Plotted features chosen by name keywords."""
    names = select_by_words(cells(spark, folder).columns, FEATURE_KEYWORDS, EXCLUDED_KEYWORDS)
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "column_name string, position int")


def feature_catalogue_select(spark: SparkSession, folder: str) -> DataFrame:
    """Named feature groups reduced to the columns the cells table has."""
    present = spark.createDataFrame([(c,) for c in cells(spark, folder).columns], "feature_name string")
    groups = read_table(spark, folder, "feature_groups")
    return groups.join(F.broadcast(present), "feature_name", "left_semi").select("group_name", "feature_name", "position")


def plot_feature_options(spark: SparkSession, folder: str) -> DataFrame:
    """The features a user can choose to plot: all catalogue names that are columns, in code-point order.

    Where the catalogue names no column, all columns but the well and the condition are offered.
    """
    named = sorted({r["feature_name"] for r in feature_catalogue_select(spark, folder).select("feature_name").distinct().collect()})
    options = named or [c for c in cells(spark, folder).columns if c not in ("well_id", "condition")]
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(options)], "feature_name string, position int")


def condition_order_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return order_ops.condition_order_by_group(background_filtered(spark, folder))


def hue_order_group(spark: SparkSession, folder: str) -> DataFrame:
    bg = background_filtered(spark, folder)
    return order_ops.hue_order_group(order_ops.condition_order_by_group(bg), agg.present_conditions(bg), DEFAULT_GROUP)


def hue_order_global(spark: SparkSession, folder: str) -> DataFrame:
    bg = background_filtered(spark, folder)
    return order_ops.hue_order_global(order_ops.condition_order_by_group(bg), agg.present_conditions(bg))


def plate_position(spark: SparkSession, folder: str) -> DataFrame:
    return plate_ops.plate_position(cells(spark, folder))


def plate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells and distinct organoids per plate position as an 8 x 12 grid per measure.

    Two well names for one position (``A1`` and ``A01``) make the grid ambiguous; the job fails and names them.
    """
    return plate_ops.plate_grid(agg.counts_per_well(background_filtered(spark, folder)), ["total_cell_nr", "organoid_count"])


def sample_single_cell(spark: SparkSession, folder: str) -> DataFrame:
    return sample_ops.sample_single_cell(background_filtered(spark, folder))


def sample_fraction_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sample_ops.sample_fraction(background_filtered(spark, folder))


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    return sample_ops.exact_sample(background_filtered(spark, folder), 8000, 42)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """100-bin histogram of cell area over background-filtered single cells."""
    return dist.histogram(background_filtered(spark, folder), HISTOGRAM_FEATURE)


def histogram_by_donor(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of cell area per chosen donor, bins shared by the donors."""
    rows = filter_donors(background_filtered(spark, folder), list(DEFAULT_DONORS))
    return dist.histogram(rows, HISTOGRAM_FEATURE, hue="donor_id")


def _conditioned(df: DataFrame) -> DataFrame:
    return df.filter(F.col("condition").isNotNull())


def kde_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Density of nuclear DAPI intensity per treatment over well means."""
    return dist.kde_curves(_conditioned(well_means(spark, folder)), CURVE_FEATURE, ["condition"])


def _level_rows(bg: DataFrame, level: str) -> DataFrame:
    return agg.aggregate_level(bg, level)


def kde_feature_panels(spark: SparkSession, folder: str) -> DataFrame:
    """The five density panels, each feature at its own aggregation level."""
    bg = background_filtered(spark, folder)
    parts = []
    for panel, feature, level in DENSITY_PANELS:
        rows = _conditioned(_level_rows(bg, level)).select("condition", F.col(feature).alias("value"))
        curve = dist.kde_curves(rows, "value", ["condition"])
        parts.append(curve.select(F.lit(panel).alias("panel"), F.lit(feature).alias("feature"), "condition", "i", "x", "density"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violin_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dist.box_stats(_conditioned(well_means(spark, folder)), CURVE_FEATURE, ["condition"])


def violin_density(spark: SparkSession, folder: str) -> DataFrame:
    return dist.kde_curves(_conditioned(well_means(spark, folder)), CURVE_FEATURE, ["condition"], dist.VIOLIN_GRID, dist.VIOLIN_CUT)


def scatter_rows(wells: DataFrame) -> DataFrame:
    rows = wells.select(
        F.col("donor_id").cast("string").alias("donor_id"), "condition", F.col(SCATTER_X).alias("x"), F.col(SCATTER_Y).alias("y")
    )
    return drop_missing(rows, ["x", "y"])


def scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Well-level (x, y) pairs with donor and treatment, rows lacking either value dropped."""
    return scatter_rows(well_means(spark, folder))


def _per_axis(points: DataFrame, fn) -> DataFrame:
    parts = [fn(points.select("condition", F.col(a).alias("value"))).select(F.lit(a).alias("axis"), "*") for a in ("x", "y")]
    return parts[0].unionByName(parts[1])


def scatter_marginals(spark: SparkSession, folder: str) -> DataFrame:
    return _marginals(scatter_points(spark, folder))


def _marginals(points: DataFrame) -> DataFrame:
    return _per_axis(_conditioned(points), lambda d: dist.box_stats(d, "value", ["condition"]))


def joint_density(spark: SparkSession, folder: str) -> DataFrame:
    """Marginal KDE of x and y per treatment, scaled by the treatment's share of rows with a curve."""
    return _joint_density(scatter_points(spark, folder))


def _joint_density(points: DataFrame) -> DataFrame:
    pts = _conditioned(points)
    curves = _per_axis(pts, lambda d: dist.kde_curves(d, "value", ["condition"]))
    stats = _per_axis(pts, lambda d: dist.curve_stats(d.withColumnRenamed("value", "_v"), "_v", ["condition"], dist.KDE_CUT, dist.KDE_GRID).select("condition", "n"))
    from pyspark.sql.window import Window

    share = stats.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("axis"))).select("axis", "condition", "share")
    out = curves.join(share, ["axis", "condition"], "inner")
    return out.select("axis", "condition", "i", "x", (F.col("density") * F.col("share")).alias("density"))


def binned_kde_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-treatment density of cell area over all background-filtered cells."""
    return dist.binned_kde_curves(_conditioned(background_filtered(spark, folder)), BINNED_FEATURE, ["condition"])


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    bg = _conditioned(background_filtered(spark, folder))
    doubles = [f.name for f in bg.schema.fields if f.dataType.typeName() == "double"]
    return dist.approx_quantiles(bg, doubles, ["condition"])


def explore_density_panels(
    spark: SparkSession, folder: str, donors: tuple[str, ...] = (), group: str | None = None, level: str = "well"
) -> DataFrame:
    """The exploration job in one go: filters, level choice, the five density
    panels, violin outlines of the signal feature and per-well plate counts.

    The filtered cells are persisted once and every view reads them. Returns
    one long table: view ('density', 'violin' or 'plate'), panel, feature,
    condition (the well name for plate rows), i (grid index or plate column),
    x (grid point) and value (density or count).
    """
    bg = filter_donors_group(background_filtered(spark, folder), list(donors), group).persist()
    try:
        views = []
        for panel, feature, panel_level in DENSITY_PANELS:
            lvl = level if panel_level == "well" else panel_level
            rows = _conditioned(_level_rows(bg, lvl)).select("condition", F.col(feature).alias("value"))
            curve = dist.kde_curves(rows, "value", ["condition"])
            views.append(curve.select(F.lit("density").alias("view"), F.lit(panel).alias("panel"), F.lit(feature).alias("feature"),
                                      "condition", "i", "x", F.col("density").alias("value")))
        signal = DENSITY_PANELS[0][1]
        vrows = _conditioned(_level_rows(bg, level)).select("condition", F.col(signal).alias("value"))
        violin = dist.kde_curves(vrows, "value", ["condition"], dist.VIOLIN_GRID, dist.VIOLIN_CUT)
        views.append(violin.select(F.lit("violin").alias("view"), F.lit("signal").alias("panel"), F.lit(signal).alias("feature"),
                                   "condition", "i", "x", F.col("density").alias("value")))
        counts = plate_ops.with_plate_position(agg.counts_per_well(bg))
        for measure in ("total_cell_nr", "organoid_count"):
            views.append(counts.select(F.lit("plate").alias("view"), F.lit(measure).alias("panel"), F.lit(None).cast("string").alias("feature"),
                                       F.col("well_id").alias("condition"), F.col("plate_col").alias("i"),
                                       F.lit(None).cast("double").alias("x"), F.col(measure).cast("double").alias("value")))
        out = views[0]
        for v in views[1:]:
            out = out.unionByName(v)
        return _materialise(out)
    finally:
        bg.unpersist()


def explore_scatter_panels(spark: SparkSession, folder: str, donors: tuple[str, ...] = (), group: str | None = None) -> DataFrame:
    """The scatter exploration in one go: histogram by donor, points, marginals and joint density.

    The filtered cells are persisted once and every view reads them. Returns one
    long table: view ('histogram', 'scatter', 'marginal' or 'density'), panel (the
    axis of marginals and densities), donor_id, condition, measure (the statistic
    of a marginal), i (bin or grid index), x (bin start, point or grid point) and
    y (count, point, statistic or density). Without ``donors`` the histogram shows
    the default donors and the other views all of them.
    """
    bg = filter_donors_group(background_filtered(spark, folder), list(donors), group).persist()
    columns = {"view": "string", "panel": "string", "donor_id": "string", "condition": "string", "measure": "string", "i": "int", "x": "double", "y": "double"}

    def view(name: str, rows: DataFrame, **given: str) -> DataFrame:
        values = {"view": F.lit(name)} | {c: F.col(source) for c, source in given.items()}
        return rows.select(*[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in columns.items()])

    try:
        points = scatter_rows(_level_rows(bg, "well")).persist()
        bins = dist.histogram(filter_donors(bg, list(donors or DEFAULT_DONORS)), HISTOGRAM_FEATURE, hue="donor_id")
        marginals = _marginals(points)
        statistics = [c for c in marginals.columns if c not in ("axis", "condition")]
        marginals = marginals.select("axis", "condition", *[F.col(c).cast("double").alias(c) for c in statistics])
        out = view("histogram", bins, donor_id="donor_id", i="bin", x="bin_lo", y="count")
        out = out.union(view("scatter", points, donor_id="donor_id", condition="condition", x="x", y="y"))
        out = out.union(view("marginal", marginals.unpivot(["axis", "condition"], statistics, "measure", "value"), panel="axis", condition="condition", measure="measure", y="value"))
        out = out.union(view("density", _joint_density(points), panel="axis", condition="condition", i="i", x="x", y="density"))
        written = _materialise(out)
        points.unpersist()
        return written
    finally:
        bg.unpersist()


def _materialise(df: DataFrame) -> DataFrame:
    """Write the small result to the checkpoint folder so it outlives the persisted input."""
    from wellspark.session import cut_lineage

    return cut_lineage(df, "explore")
