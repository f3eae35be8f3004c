"""The learning job: well-level rows -> standardised features -> PCA, k-means,
Ward, kNN graph, modularity communities, t-SNE and UMAP inputs and layouts.

Learning rows are the well means with a known donor and condition and usable
values in the first twelve numeric features, capped at 8,000 rows by an exact
seeded sample. Row ids number the rows in (donor_id, well_id, condition) order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.names import DEFAULT_LEARNING_FEATURES, numeric_feature_columns
from wellspark.operators import graph, layout, learn, ward
from wellspark.operators.aggregate import well_means
from wellspark.operators.filters import drop_background, drop_missing
from wellspark.plans.explore import cells as merged_cells
from wellspark.session import cut_lineage, side_by_side

KEYS = list(learn.LEARNING_KEYS)
K_CLUSTERS = 4
LEIDEN_NEIGHBOURS = 15
TSNE_PERPLEXITY = 30
UMAP_NEIGHBOURS = 20


@dataclass
class LearningSet:
    rows: DataFrame  # keys, row_id, standardised features
    features: list[str]
    n: int


def learning_features(cells: DataFrame, count: int = DEFAULT_LEARNING_FEATURES) -> list[str]:
    return numeric_feature_columns(cells.schema)[:count]


def learning_set(spark: SparkSession, folder: str, max_points: int | None = learn.MAX_POINTS) -> LearningSet:
    """Standardised learning rows with row ids, materialised once to the checkpoint folder."""
    cells = merged_cells(spark, folder)
    feats = learning_features(cells)
    rows = learn.learning_rows(well_means(drop_background(cells)), feats, max_points)
    std = learn.standardize(rows, feats, keep=KEYS)
    std = cut_lineage(learn.with_row_ids(std, KEYS))
    return LearningSet(std, feats, std.count())


def neighbours(n: int, wanted: int) -> int:
    return min(wanted, max(2, n - 1))


def perplexity(n: int) -> int:
    return min(TSNE_PERPLEXITY, max(5, n // 3))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    s = learning_set(spark, folder)
    return s.rows.select(*KEYS, *s.features)


def _pca(s: LearningSet):
    return learn.pca_fit(s.rows, s.features, 2)


def pca_2d(spark: SparkSession, folder: str) -> DataFrame:
    s = learning_set(spark, folder)
    _, mean, _, axes = _pca(s)
    return learn.pca_project(s.rows, s.features, mean, axes, keep=KEYS)


def pca_components(spark: SparkSession, folder: str) -> DataFrame:
    s = learning_set(spark, folder)
    n, _, vals, axes = _pca(s)
    return learn.pca_components_table(spark, s.features, n, vals, axes)


def _start(s: LearningSet) -> DataFrame:
    """First two principal components as (row_id, x, y), where the layouts begin."""
    _, mean, _, axes = _pca(s)
    return learn.pca_project(s.rows, s.features, mean, axes, keep=["row_id"]).toDF("row_id", "x", "y")


def _tsne(s: LearningSet) -> DataFrame:
    return layout.affinity_layout(_start(s), _affinities(s), s.n).toDF("row_id", "tsne_1", "tsne_2")


def _umap(s: LearningSet) -> DataFrame:
    return layout.membership_layout(_start(s), _fuzzy_graph(s), s.n).toDF("row_id", "umap_1", "umap_2")


def tsne_2d(spark: SparkSession, folder: str) -> DataFrame:
    """t-SNE layout of the learning rows, begun at their principal components."""
    s = learning_set(spark, folder)
    return s.rows.join(_tsne(s), "row_id").select(*KEYS, "tsne_1", "tsne_2")


def umap_2d(spark: SparkSession, folder: str) -> DataFrame:
    """UMAP layout of the learning rows with minimum distance 0.1."""
    s = learning_set(spark, folder)
    return s.rows.join(_umap(s), "row_id").select(*KEYS, "umap_1", "umap_2")


def _kmeans(rows: DataFrame, feats: list[str]):
    return learn.kmeans(rows, feats, K_CLUSTERS, learn.DEFAULT_SEED)


def kmeans_labels(spark: SparkSession, folder: str) -> DataFrame:
    s = learning_set(spark, folder)
    _, assigned = _kmeans(s.rows, s.features)
    return assigned.select(*KEYS, F.concat(F.lit("KM_"), F.col("cluster").cast("string")).alias("cluster_kmeans"))


def ward_labels(spark: SparkSession, folder: str) -> DataFrame:
    s = learning_set(spark, folder)
    labels = ward.ward_exact(s.rows, s.features, K_CLUSTERS)
    return s.rows.join(labels, "row_id").select(*KEYS, F.concat(F.lit("HC_"), F.col("cluster").cast("string")).alias("cluster_hierarchical"))


def knn_graph(spark: SparkSession, folder: str) -> DataFrame:
    s = learning_set(spark, folder)
    return graph.knn_graph(s.rows, s.features, neighbours(s.n, LEIDEN_NEIGHBOURS))


def knn_edges_upper(spark: SparkSession, folder: str) -> DataFrame:
    return graph.knn_edges_upper(knn_graph(spark, folder))


def knn_edges_union(spark: SparkSession, folder: str) -> DataFrame:
    return graph.knn_edges_union(knn_graph(spark, folder))


def _leiden(s: LearningSet) -> DataFrame:
    knn = cut_lineage(graph.knn_graph(s.rows, s.features, neighbours(s.n, LEIDEN_NEIGHBOURS)))
    edges = graph.knn_edges_upper(knn)
    return graph.modularity_communities(s.rows.select("row_id"), edges)


def leiden_communities(spark: SparkSession, folder: str) -> DataFrame:
    s = learning_set(spark, folder)
    comm = _leiden(s)
    return s.rows.join(comm.withColumnRenamed("node", "row_id"), "row_id").select(
        *KEYS, F.concat(F.lit("LD_"), F.col("community").cast("string")).alias("cluster_leiden")
    )


def _affinities(s: LearningSet) -> DataFrame:
    p = perplexity(s.n)
    k = min(s.n - 1, int(math.floor(3 * p + 1)))
    return graph.tsne_affinities(graph.tsne_conditional(s.rows, s.features, p, k), s.n)


def tsne_affinities(spark: SparkSession, folder: str) -> DataFrame:
    return _affinities(learning_set(spark, folder))


def _fuzzy_graph(s: LearningSet) -> DataFrame:
    return graph.umap_fuzzy_graph(graph.umap_memberships(s.rows, s.features, neighbours(s.n, UMAP_NEIGHBOURS)))


def umap_fuzzy_graph(spark: SparkSession, folder: str) -> DataFrame:
    return _fuzzy_graph(learning_set(spark, folder))


EMBEDDING_SCHEMA = (
    "donor_id bigint, well_id string, condition string, pca_1 double, pca_2 double, tsne_1 double, tsne_2 double, "
    "umap_1 double, umap_2 double, cluster_kmeans string, cluster_hierarchical string, cluster_leiden string"
)
#: Fewest learning rows with which layouts and clusters mean anything.
FEWEST_ROWS = 5


def embedding_table(spark: SparkSession, folder: str) -> DataFrame:
    """The learning job's result: one row per learning row with three layouts and three cluster labels.

    With fewer than ``FEWEST_ROWS`` learning rows it is empty but keeps its columns.
    All parts start from one stored learning set and meet by row id.
    """
    s = learning_set(spark, folder)
    if s.n < FEWEST_ROWS:
        return spark.createDataFrame([], EMBEDDING_SCHEMA)
    label = lambda prefix, name, as_name: F.concat(F.lit(prefix), F.col(name).cast("string")).alias(as_name)
    parts = side_by_side(
        spark,
        [
            lambda: _start(s).toDF("row_id", "pca_1", "pca_2"),
            lambda: _tsne(s),
            lambda: _umap(s),
            lambda: _kmeans(s.rows, s.features)[1].select("row_id", label("KM_", "cluster", "cluster_kmeans")),
            lambda: ward.ward_exact(s.rows, s.features, K_CLUSTERS).select("row_id", label("HC_", "cluster", "cluster_hierarchical")),
            lambda: _leiden(s).select(F.col("node").alias("row_id"), label("LD_", "community", "cluster_leiden")),
        ],
    )
    out = s.rows.select("row_id", *KEYS)
    for part in parts:
        out = out.join(part, "row_id")
    return out.drop("row_id")


def run_note(spark: SparkSession, folder: str) -> DataFrame:
    s = learning_set(spark, folder)
    row = (s.n, len(s.features), perplexity(s.n), neighbours(s.n, LEIDEN_NEIGHBOURS), neighbours(s.n, UMAP_NEIGHBOURS))
    return spark.createDataFrame([row], "rows_embedded bigint, features_used int, tsne_perplexity int, leiden_neighbors int, umap_neighbors int")


def _all_cells(spark: SparkSession, folder: str):
    cells = drop_background(merged_cells(spark, folder))
    feats = learning_features(cells)
    rows = drop_missing(cells.select(*[F.col(f).cast("double").alias(f) for f in feats]), feats)
    return learn.standardize(rows, feats), feats


def pca_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Principal components of every background-filtered cell (no point cap)."""
    std, feats = _all_cells(spark, folder)
    n, _, vals, axes = learn.pca_fit(std, feats, 2)
    return learn.pca_components_table(spark, feats, n, vals, axes)


def kmeans_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """k-means over every background-filtered cell: cluster sizes and centres."""
    std, feats = _all_cells(spark, folder)
    std = cut_lineage(std)
    centers, assigned = _kmeans(std, feats)
    out = assigned.groupBy("cluster").agg(F.count("*").alias("size"), *[F.avg(f).alias(f) for f in feats])
    return out.select(F.col("cluster").cast("int"), F.col("size").cast("bigint"), *feats)


def ward_labels_at_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Ward-style clusters over all well-level rows (no point cap), via micro-clusters."""
    s = learning_set(spark, folder, max_points=None)
    out, _ = ward.ward_at_scale(s.rows, s.features, K_CLUSTERS)
    return out.select(*KEYS, F.concat(F.lit("HC_"), F.col("cluster").cast("string")).alias("cluster_hierarchical"))


def knn_graph_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 15 nearest neighbours of every well-level row (no point cap)."""
    s = learning_set(spark, folder, max_points=None)
    return graph.knn_approx(s.rows, s.features, neighbours(s.n, LEIDEN_NEIGHBOURS))
