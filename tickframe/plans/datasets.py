"""Labelled data-set reports, scaling and principal components.

The labelled rows are the complete rows of the member feature table with
their same-day move class. Reports that fit something (scaling, PCA) first
store the labelled rows in the checkpoint folder, so the fit's passes
and the final projection read stored rows instead of recomputing the whole
feature plan, and a lost executor costs a re-read rather than a recompute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import datasets, decomposition
from tickframe.operators.indicators import complete_cases as _complete
from tickframe.plans import inputs
from tickframe.session import stored_rows
from tickframe.sources import storage

KEYS = ["date", "ticker"]


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _complete(inputs.member_features(spark, tables_dir))


def movement_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.labelled_rows(spark, tables_dir).select(*KEYS, "ret_1d", "label")


def next_day_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.next_day_labels(inputs.member_features(spark, tables_dir))


def binary_up_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.with_up_flag(inputs.labelled_rows(spark, tables_dir)).select(*KEYS, "label", "up")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.assemble_features(inputs.labelled_rows(spark, tables_dir)).select(*KEYS, "features", "label")


def labelled_keys(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Keys of the labelled rows, stored because finding positions reads them twice."""
    return stored_rows(inputs.labelled_rows(spark, tables_dir).select(*KEYS, *columns))


def chronological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.chronological_position(labelled_keys(spark, tables_dir)).select(*KEYS, "position")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.chronological_split(labelled_keys(spark, tables_dir)).select(*KEYS, "split")


def capped_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = stored_rows(inputs.labelled_rows(spark, tables_dir).select(*KEYS, "label"))
    return datasets.capped_sample(rows)


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` labelled rows by date, then ticker."""
    rows = inputs.labelled_rows(spark, tables_dir).select(*KEYS, "adj_close", "ret_1d", "label")
    return rows.orderBy(*KEYS).limit(n)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.class_distribution(inputs.labelled_rows(spark, tables_dir))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.dataset_overview(inputs.labelled_rows(spark, tables_dir))


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = datasets.chronological_split(labelled_keys(spark, tables_dir, "label"))
    return datasets.balanced_class_weights(split.where("split = 'train'"))


def class_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.with_class_name(inputs.labelled_rows(spark, tables_dir)).select(*KEYS, "label", "name")


@dataclass
class Prepared:
    """Labelled rows (stored), their scaling, kept axes and component scores."""

    labelled: DataFrame
    scaling: decomposition.Scaling
    axes: decomposition.Axes
    scored: DataFrame  # keys, label, ret columns, z and pcs


def prepare(labelled: DataFrame) -> Prepared:
    """Standardise the model inputs over all labelled rows and fit the kept principal axes."""
    stored = stored_rows(labelled)
    scaling = decomposition.fit_scaling(stored, datasets.MODEL_INPUTS)
    z = decomposition.standardize(stored, datasets.MODEL_INPUTS, scaling)
    axes = decomposition.fit_pca(z, datasets.MODEL_INPUTS)
    return Prepared(stored, scaling, axes, decomposition.project(z, axes))


def prepared(spark: SparkSession, tables_dir: str, next_day: bool = False) -> Prepared:
    """The member rows prepared for a model of the same day's move, or of the next trading row's."""
    if next_day:
        return prepare(datasets.next_day_rows(inputs.member_features(spark, tables_dir)))
    return prepare(inputs.labelled_rows(spark, tables_dir))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = inputs.labelled_rows(spark, tables_dir)
    stored = stored_rows(rows)
    return decomposition.standardize(stored, datasets.MODEL_INPUTS).select(*KEYS, "z", "label")


def pca_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decomposition.loadings_table(spark, prepared(spark, tables_dir).axes)


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared(spark, tables_dir).scored.select(*KEYS, "pcs")


def explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decomposition.variance_table(spark, prepared(spark, tables_dir).axes)


def write_component_table(prep: Prepared, path: str) -> DataFrame:
    """Store keys, component scores and label, replacing the old table; return it read back."""
    storage.write_parquet(prep.scored.select(*KEYS, "pcs", "label"), path)
    return prep.labelled.sparkSession.read.parquet(path)


def component_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored table ``components`` by the scores and labels of all labelled rows."""
    return storage.replace_table(prepared(spark, tables_dir).scored.select(*KEYS, "pcs", "label"), "components")


def component_rows(df: DataFrame) -> DataFrame:
    """Keys, ``pcs`` and ``label`` with ``up`` added."""
    return df.select(*KEYS, "pcs", "label").withColumn("up", (F.col("label") == 2).cast("int"))
