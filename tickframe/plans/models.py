"""Classifier jobs: logistic baseline, tuned random forest and the up-versus-rest network.

All jobs share one preparation (labelled rows stored once, z-scores, principal
components) and the same chronological 80/20 split. With ``next_day`` they learn
the move of the ticker's next trading row instead of the same day's. Every job stores its
outputs in a fixed folder, where a later run replaces them, and returns the main
result as a DataFrame read back from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.labels import CLASS_NAMES, CLASSES, UP
from tickframe.operators import classifiers, datasets, evaluation
from tickframe.plans.datasets import KEYS, Prepared, prepared, write_component_table
from tickframe.session import run_dir, stored_rows, table_dir
from tickframe.sources import storage


@dataclass
class SplitRows:
    train: DataFrame
    test: DataFrame


def split_rows(prep: Prepared) -> SplitRows:
    """Train rows (with balanced weights) and test rows of the prepared data."""
    rows = prep.scored.select(*KEYS, "label", "ret_5d", "z", "pcs").withColumn("up", (F.col("label") == UP).cast("int"))
    split = stored_rows(datasets.chronological_split(rows))
    train = datasets.with_class_weights(split.where("split = 'train'").drop("split", "position"))
    test = split.where("split = 'test'").drop("split", "position")
    return SplitRows(train, test)


def _probability_columns(scored: DataFrame) -> DataFrame:
    p = F.col("probability")
    return scored.withColumns(
        {evaluation.SCORE_COLUMNS[c]: F.element_at(p, c + 1) for c in CLASSES}
    )


def per_class_report(scored: DataFrame, decision: str = "prediction") -> DataFrame:
    """Per class 0, 1, 2: precision, recall, F1, support of ``decision`` and AUC of the probabilities."""
    stats = evaluation.class_stats(scored, "label", decision)
    auc = evaluation.roc_auc(evaluation.one_vs_rest(_probability_columns(scored)))
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return (
        stats.select(
            "class",
            F.element_at(names, F.col("class")).alias("name"),
            "precision",
            "recall",
            "f1",
            "support",
        )
        .join(auc.withColumnRenamed("row", "name"), "name", "left")
        .select("class", "name", "precision", "recall", "f1", "support", "auc")
        .orderBy("class")
    )


def logistic_scores(prep: Prepared) -> DataFrame:
    rows = split_rows(prep)
    model = classifiers.fit_logistic(rows.train, "pcs")
    return classifiers.score(model, rows.test, "pcs", [*KEYS, "label"])


def logistic_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced softmax regression on the components; scores of the test rows."""
    return logistic_scores(prepared(spark, tables_dir))


def logistic_baseline_job(spark: SparkSession, tables_dir: str, next_day: bool = False) -> DataFrame:
    """Components, a balanced logistic model and its per-class hold-out report (stored)."""
    out = table_dir(spark, "logistic")
    prep = prepared(spark, tables_dir, next_day)
    write_component_table(prep, f"{out}/components.parquet")
    storage.write_parquet(logistic_scores(prep), f"{out}/scored.parquet")
    scored = spark.read.parquet(f"{out}/scored.parquet")
    storage.write_parquet(per_class_report(scored), f"{out}/report.parquet")
    return spark.read.parquet(f"{out}/report.parquet")


def forest_scores(prep: Prepared, trees: int = 100) -> DataFrame:
    rows = split_rows(prep)
    model = classifiers.fit_forest(rows.train, "z", trees=trees)
    return classifiers.score(model, rows.test, "z", [*KEYS, "label"])


def forest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree random forest on the z-scores; scores of the test rows."""
    return forest_scores(prepared(spark, tables_dir))


def forest_threshold_job(spark: SparkSession, tables_dir: str, next_day: bool = False) -> DataFrame:
    """Forest scores, the best threshold pair on them, and the tuned decisions' report."""
    out = table_dir(spark, "forest")
    prep = prepared(spark, tables_dir, next_day)
    storage.write_parquet(forest_scores(prep), f"{out}/scored.parquet")
    scored = _probability_columns(spark.read.parquet(f"{out}/scored.parquet"))
    best = evaluation.best_thresholds(evaluation.threshold_grid(scored))
    storage.write_parquet(best, f"{out}/thresholds.parquet")
    pair = spark.read.parquet(f"{out}/thresholds.parquet").first()
    decided = scored.withColumn(
        "decision", evaluation.threshold_decision(F.col("p_up"), F.col("p_down"), pair["up_t"], pair["down_t"])
    )
    report = per_class_report(decided, "decision").drop("name")
    storage.write_parquet(report, f"{out}/report.parquet")
    return spark.read.parquet(f"{out}/report.parquet")


def network_fit(prep_rows: DataFrame):
    """Fit the network on the training rows of keyed component rows with ``label``."""
    rows = prep_rows.withColumn("up", (F.col("label") == UP).cast("int"))
    split = stored_rows(datasets.chronological_split(rows))
    train = split.where("split = 'train'").drop("split", "position")
    test = split.where("split = 'test'").drop("split", "position")
    return classifiers.fit_network(train, "pcs", "up"), train, test


def mlp_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up-versus-rest network on the components; predictions for the test rows."""
    prep = prepared(spark, tables_dir)
    fit, _, test = network_fit(prep.scored.select(*KEYS, "pcs", "label"))
    return classifiers.score_network(fit, test)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType(), False),
        T.StructField("loss", T.DoubleType(), True),
        T.StructField("val_score", T.DoubleType(), False),
    ]
)


def history_table(spark: SparkSession, fit: classifiers.NetworkFit) -> DataFrame:
    return spark.createDataFrame([(h.round, h.loss, h.val_score) for h in fit.history], HISTORY_SCHEMA)


def early_stopping_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training loss and validation accuracy per round of the network fit."""
    prep = prepared(spark, tables_dir)
    fit, _, _ = network_fit(prep.scored.select(*KEYS, "pcs", "label"))
    return history_table(spark, fit)


SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("hidden_layer_sizes", T.ArrayType(T.IntegerType()), True),
        T.StructField("activation", T.StringType(), True),
        T.StructField("solver", T.StringType(), True),
        T.StructField("alpha", T.DoubleType(), True),
        T.StructField("batch_size", T.IntegerType(), True),
        T.StructField("learning_rate", T.StringType(), True),
        T.StructField("learning_rate_init", T.DoubleType(), True),
        T.StructField("max_iter", T.IntegerType(), True),
        T.StructField("early_stopping", T.BooleanType(), True),
        T.StructField("validation_fraction", T.DoubleType(), True),
        T.StructField("n_iter_no_change", T.IntegerType(), True),
        T.StructField("layers", T.ArrayType(T.IntegerType()), True),
        T.StructField("iterations_per_round", T.IntegerType(), True),
        T.StructField("seed", T.LongType(), True),
        T.StructField("rounds", T.IntegerType(), True),
        T.StructField("best_round", T.IntegerType(), True),
    ]
)


def run_mlp_job(spark: SparkSession, cluster_table: DataFrame, out: str) -> DataFrame:
    """Network job over a stored cluster table: predictions, metrics, report, history, settings."""
    rows = cluster_table.select(*KEYS, "pcs", "label")
    fit, _, test = network_fit(rows)
    storage.write_parquet(classifiers.score_network(fit, test), f"{out}/predictions.parquet")
    predictions = spark.read.parquet(f"{out}/predictions.parquet")
    metrics = evaluation.binary_metrics(F.col("true_label"), F.col("predicted"), predictions)
    storage.write_parquet(metrics, f"{out}/metrics.parquet")
    report = evaluation.classification_report(
        predictions.select(F.col("true_label").alias("label"), F.col("predicted").alias("prediction")),
        names={0: "rest", 1: "up"},
    )
    storage.write_parquet(report, f"{out}/report.parquet")
    storage.write_parquet(history_table(spark, fit), f"{out}/history.parquet")
    settings = spark.createDataFrame([tuple(fit.settings[f.name] for f in SETTINGS_SCHEMA.fields)], SETTINGS_SCHEMA)
    storage.write_parquet(settings, f"{out}/settings.parquet")
    return predictions


def mlp_job(spark: SparkSession, tables_dir: str, next_day: bool = False) -> DataFrame:
    """Cluster table, then the network job over it."""
    from tickframe.plans.clusters import run_cluster_job

    prep = prepared(spark, tables_dir, next_day)
    out = table_dir(spark, "network")
    clusters = run_cluster_job(spark, prep, f"{out}/clusters")
    return run_mlp_job(spark, clusters.table, out)


def full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature, logistic, forest, cluster and network jobs in order on one prepared data set.

    Returns one row per stored output: job, output name, path and row count.
    """
    from tickframe.plans.clusters import run_cluster_job
    from tickframe.plans.features import run_feature_table_job
    from tickframe.plans.inputs import label_rows
    from tickframe.sources.tables import table_path

    out = run_dir(spark, "full_run")
    features = run_feature_table_job(
        spark, table_path(tables_dir, "bars"), table_path(tables_dir, "listings"), f"{out}/features.parquet"
    )
    from tickframe.plans.datasets import prepare

    prep = prepare(label_rows(features))
    components = write_component_table(prep, f"{out}/components.parquet")
    storage.write_parquet(logistic_scores(prep), f"{out}/logistic_scored.parquet")
    logistic = spark.read.parquet(f"{out}/logistic_scored.parquet")
    storage.write_parquet(per_class_report(logistic), f"{out}/logistic_report.parquet")
    storage.write_parquet(forest_scores(prep), f"{out}/forest_scored.parquet")
    forest = _probability_columns(spark.read.parquet(f"{out}/forest_scored.parquet"))
    best = evaluation.best_thresholds(evaluation.threshold_grid(forest))
    storage.write_parquet(best, f"{out}/forest_thresholds.parquet")
    pair = spark.read.parquet(f"{out}/forest_thresholds.parquet").first()
    decided = forest.withColumn(
        "decision", evaluation.threshold_decision(F.col("p_up"), F.col("p_down"), pair["up_t"], pair["down_t"])
    )
    storage.write_parquet(per_class_report(decided, "decision"), f"{out}/forest_report.parquet")
    clusters = run_cluster_job(spark, prep, f"{out}/clusters")
    run_mlp_job(spark, clusters.table, f"{out}/network")
    outputs = [
        ("features", "features", f"{out}/features.parquet"),
        ("logistic", "components", f"{out}/components.parquet"),
        ("logistic", "scored", f"{out}/logistic_scored.parquet"),
        ("logistic", "report", f"{out}/logistic_report.parquet"),
        ("forest", "scored", f"{out}/forest_scored.parquet"),
        ("forest", "thresholds", f"{out}/forest_thresholds.parquet"),
        ("forest", "report", f"{out}/forest_report.parquet"),
        ("clusters", "clusters", f"{out}/clusters/clusters.parquet"),
        ("clusters", "inertia", f"{out}/clusters/inertia.parquet"),
        ("clusters", "metrics", f"{out}/clusters/metrics.parquet"),
        ("network", "predictions", f"{out}/network/predictions.parquet"),
        ("network", "metrics", f"{out}/network/metrics.parquet"),
        ("network", "report", f"{out}/network/report.parquet"),
        ("network", "history", f"{out}/network/history.parquet"),
        ("network", "settings", f"{out}/network/settings.parquet"),
    ]
    del components
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(job).alias("job"), F.lit(name).alias("output"), F.lit(path).alias("path"), "rows"
        )
        for job, name, path in outputs
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
