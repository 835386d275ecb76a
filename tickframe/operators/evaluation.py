"""Classifier evaluation as distributed aggregates.

Every metric here is computed from counts that Spark aggregates map-side:
confusion counts for precision/recall/F1, score-group counts for ROC and AUC,
and cells of a small grid for the threshold search. No scored row reaches the
driver.

ROC curves need running totals in descending score order. A window over a
whole class would run in one task per class, so the running totals are built
in two levels: scores are sorted into ranges of about equal size, the totals of
the ranges are accumulated in a small table, and each range accumulates its own
rows in its own task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.labels import CLASS_NAMES, CLASSES, DOWN, NEUTRAL, UP
from tickframe.operators.joins import bounded_broadcast
from tickframe.session import cut_lineage

SCORE_COLUMNS = {DOWN: "p_down", NEUTRAL: "p_neutral", UP: "p_up"}

# Distinct scores whose running totals one task forms.
RANGE_ROWS = 200_000


def formula_scores(rows: DataFrame, ret: str = "ret_5d", scale: float = 50.0) -> DataFrame:
    """Class probabilities defined by a formula instead of a fitted model.

    With ``z = scale * ret``: ``p_down, p_neutral, p_up`` are the softmax of
    ``(-z, 0, z)`` and ``prediction`` is the sign of ``z`` mapped to 0, 1, 2.
    Used to check evaluation code exactly. The softmax subtracts ``|z|`` first,
    so extreme returns cannot overflow.
    """
    z = F.lit(scale) * F.col(ret)
    m = F.abs(z)
    e_down, e_mid, e_up = F.exp(-z - m), F.exp(-m), F.exp(z - m)
    s = e_down + e_mid + e_up
    return rows.select(
        "date",
        "ticker",
        "label",
        (e_down / s).alias("p_down"),
        (e_mid / s).alias("p_neutral"),
        (e_up / s).alias("p_up"),
        F.when(z > 0, F.lit(UP)).when(z < 0, F.lit(DOWN)).otherwise(F.lit(NEUTRAL)).cast("int").alias("prediction"),
    )


def probability_vector(df: DataFrame, out: str = "probability") -> DataFrame:
    """``[p_down, p_neutral, p_up]`` as one array column."""
    return df.withColumn(out, F.array(*[F.col(SCORE_COLUMNS[c]) for c in CLASSES]))


def class_probability(df: DataFrame, cls: int = UP, vector: str = "probability") -> Column:
    """One class's entry of a probability array column (classes are 0-based)."""
    return F.element_at(F.col(vector), F.lit(cls + 1))


def one_vs_rest(df: DataFrame, label: str = "label", keys: tuple[str, ...] = ("date", "ticker")) -> DataFrame:
    """Three rows per scored row: ``class``, ``is_class`` and that class's ``score``."""
    stacked = F.stack(
        F.lit(len(CLASSES)), *[x for c in CLASSES for x in (F.lit(c), F.col(SCORE_COLUMNS[c]))]
    ).alias("class", "score")
    return df.select(*keys, label, stacked).select(
        *keys,
        F.col("class").cast("int"),
        (F.col(label) == F.col("class")).cast("int").alias("is_class"),
        F.col("score").cast("double"),
    )


def threshold_decision(p_up: Column, p_down: Column, up_t, down_t) -> Column:
    """2 if ``p_up > up_t``, else 0 if ``p_down > down_t``, else 1 (up wins)."""
    up_t = up_t if isinstance(up_t, Column) else F.lit(float(up_t))
    down_t = down_t if isinstance(down_t, Column) else F.lit(float(down_t))
    return F.when(p_up > up_t, F.lit(UP)).when(p_down > down_t, F.lit(DOWN)).otherwise(F.lit(NEUTRAL)).cast("int")


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction", classes=CLASSES) -> DataFrame:
    """One row per (label, prediction) pair of ``classes``, zero cells included; one pass."""
    counts = df.agg(
        *[
            F.count_if((F.col(label) == t) & (F.col(prediction) == p)).alias(f"c_{t}_{p}")
            for t in classes
            for p in classes
        ]
    )
    cells = F.stack(
        F.lit(len(classes) ** 2),
        *[x for t in classes for p in classes for x in (F.lit(t), F.lit(p), F.col(f"c_{t}_{p}"))],
    ).alias("label", "prediction", "rows")
    return counts.select(cells).select(
        F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("rows").cast("long")
    )


def class_stats(df: DataFrame, label: str = "label", prediction: str = "prediction", classes=CLASSES) -> DataFrame:
    """Per class: tp, fp, fn, support and precision/recall/F1 (0 on a zero divisor).

    ``present`` marks classes found in the labels or the predictions. One
    aggregate over the rows, then a three-row projection.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in classes:
        is_l, is_p = F.col(label) == c, F.col(prediction) == c
        aggs += [
            F.count_if(is_l & is_p).alias(f"tp{c}"),
            F.count_if(~is_l & is_p).alias(f"fp{c}"),
            F.count_if(is_l & ~is_p).alias(f"fn{c}"),
        ]
    counts = df.agg(*aggs)
    rows = F.stack(
        F.lit(len(classes)), *[x for c in classes for x in (F.lit(c), F.col(f"tp{c}"), F.col(f"fp{c}"), F.col(f"fn{c}"))]
    ).alias("class", "tp", "fp", "fn")
    return _with_rates(counts.select("n", rows))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _with_rates(stats: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return stats.select(
        F.col("class").cast("int"),
        F.col("tp").cast("long"),
        F.col("fp").cast("long"),
        F.col("fn").cast("long"),
        (tp + fn).cast("long").alias("support"),
        F.col("n").cast("long"),
        ((tp + fn + fp) > 0).alias("present"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def macro_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and unweighted means of precision, recall and F1 over present classes."""
    stats = class_stats(df, label, prediction).where("present")
    return stats.agg(
        _ratio(F.sum("tp"), F.max("n")).alias("accuracy"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
    ).select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["accuracy", "precision", "recall", "f1"]])


def binary_metrics(truth: Column, predicted: Column, df: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the positive class, from 0/1 columns."""
    t, p = truth == 1, predicted == 1
    c = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(t & p).alias("tp"),
        F.count_if(~t & p).alias("fp"),
        F.count_if(t & ~p).alias("fn"),
        F.count_if(~t & ~p).alias("tn"),
    )
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return c.select(
        _ratio(tp + tn, F.col("n")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def classification_report(
    df: DataFrame, label: str = "label", prediction: str = "prediction", names: dict[int, str] = CLASS_NAMES
) -> DataFrame:
    """Per-class rows named by ``names``, then ``accuracy``, ``macro avg`` and ``weighted avg`` rows."""
    stats = class_stats(df, label, prediction).where("present")
    named = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    per_class = stats.select(
        F.element_at(named, F.col("class")).alias("row"),
        "precision",
        "recall",
        "f1",
        "support",
        F.col("class").alias("_order"),
    )
    summary = stats.agg(
        _ratio(F.sum("tp"), F.max("n")).alias("accuracy"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        _ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
        F.max("n").alias("n"),
    )
    null = F.lit(None).cast("double")
    tail = summary.select(
        F.stack(
            F.lit(3),
            F.lit("accuracy"), null, null, F.col("accuracy"), F.lit(10),
            F.lit("macro avg"), F.col("mp"), F.col("mr"), F.col("mf"), F.lit(11),
            F.lit("weighted avg"), F.col("wp"), F.col("wr"), F.col("wf"), F.lit(12),
        ).alias("row", "precision", "recall", "f1", "_order"),
        F.col("n").alias("support"),
    ).select("row", "precision", "recall", "f1", "support", "_order")
    return (
        per_class.unionByName(tail)
        .select(
            "row",
            F.col("precision").cast("double"),
            F.col("recall").cast("double"),
            F.col("f1").cast("double"),
            F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def _score_groups(scores: DataFrame, range_rows: int) -> DataFrame:
    """Per (class, score): positives, negatives and ``bucket``, the number of a range of falling scores.

    The groups are stored once, so the scores behind them are computed once. A
    range has about ``range_rows`` groups however many there are.
    """
    groups = cut_lineage(
        scores.groupBy("class", "score").agg(
            F.sum("is_class").cast("long").alias("pos"),
            F.sum(1 - F.col("is_class")).cast("long").alias("neg"),
        )
    )
    ranges = max(1, math.ceil(groups.count() / range_rows))
    return cut_lineage(groups.repartitionByRange(ranges, F.col("class"), F.desc("score")).withColumn("bucket", F.spark_partition_id()))


def score_group_totals(scores: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Descending-score running totals per (class, distinct score).

    Input columns: ``class``, ``is_class`` (0/1) and ``score``. Output per
    group: ``pos``, ``neg``, inclusive running totals ``tps`` and ``fps``, the
    class totals ``P`` and ``N``, and ``next_pos``/``next_neg`` of the next
    lower score (NULL for the lowest).
    """
    groups = _score_groups(scores, range_rows)
    per_bucket = groups.groupBy("class", "bucket").agg(
        F.sum("pos").alias("b_pos"),
        F.sum("neg").alias("b_neg"),
        F.max_by(F.struct("pos", "neg"), F.col("score")).alias("b_top"),
    )
    down = Window.partitionBy("class").orderBy("bucket")
    before = down.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("class")
    offsets = per_bucket.select(
        "class",
        "bucket",
        F.coalesce(F.sum("b_pos").over(before), F.lit(0)).alias("pos_before"),
        F.coalesce(F.sum("b_neg").over(before), F.lit(0)).alias("neg_before"),
        F.sum("b_pos").over(whole).alias("P"),
        F.sum("b_neg").over(whole).alias("N"),
        F.lead("b_top", 1).over(down).alias("next_top"),
    )
    # One row per range, and one more for each class that begins inside one.
    joined = groups.join(bounded_broadcast(offsets), ["class", "bucket"])
    inner = Window.partitionBy("class", "bucket").orderBy(F.desc("score"))
    running = inner.rowsBetween(Window.unboundedPreceding, 0)
    nxt = F.lead(F.struct("pos", "neg"), 1).over(inner)
    return joined.select(
        "class",
        "score",
        "pos",
        "neg",
        (F.col("pos_before") + F.sum("pos").over(running)).alias("tps"),
        (F.col("neg_before") + F.sum("neg").over(running)).alias("fps"),
        "P",
        "N",
        (F.col("pos_before") + F.col("neg_before") == 0).alias("_first_bucket"),
        F.row_number().over(inner).alias("_rank_in_bucket"),
        F.coalesce(nxt, F.col("next_top")).alias("_next"),
    ).select(
        "*",
        (F.col("_first_bucket") & (F.col("_rank_in_bucket") == 1)).alias("is_first"),
        F.col("_next.pos").alias("next_pos"),
        F.col("_next.neg").alias("next_neg"),
    ).drop("_first_bucket", "_rank_in_bucket", "_next")


def roc_curve(scores: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One-versus-rest ROC points per class from ``(class, is_class, score)`` rows.

    ``(0, 0)`` at threshold +Infinity, then one point per distinct score in
    descending order; a point whose steps before and after are equal in both
    rates lies on a straight segment and is dropped (the first and last
    distinct-score points are kept). Classes without positives or negatives
    give no rows.
    """
    g = score_group_totals(scores, range_rows).where((F.col("P") > 0) & (F.col("N") > 0))
    keep = (
        F.col("is_first")
        | F.col("next_pos").isNull()
        | (F.col("pos") != F.col("next_pos"))
        | (F.col("neg") != F.col("next_neg"))
    )
    points = g.where(keep).select(
        "class",
        F.col("score").alias("threshold"),
        (F.col("fps") / F.col("N")).alias("fpr"),
        (F.col("tps") / F.col("P")).alias("tpr"),
    )
    origins = g.where("is_first").select(
        "class", F.lit(math.inf).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origins.unionByName(points)


def roc_auc(scores: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Trapezoid area under each class's ROC curve (ties count half) and their macro mean.

    Rows ``down``, ``neutral``, ``up`` (NULL when a class lacks positives or
    negatives) and ``macro``, the mean of the non-NULL class values.
    """
    g = score_group_totals(scores, range_rows)
    per_class = g.groupBy("class").agg(
        F.sum(F.col("neg") * (F.col("tps") - F.col("pos") / 2.0)).alias("_area"),
        F.max("P").alias("P"),
        F.max("N").alias("N"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_area") / (F.col("P") * F.col("N")))
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    classes = F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("class")
    # Classes absent from the input still get a (NULL) row.
    all_classes = per_class.sparkSession.range(1).select(classes)
    filled = all_classes.join(per_class.select("class", auc.alias("auc")), "class", "left")
    rows = filled.select(F.element_at(names, F.col("class")).alias("row"), F.col("auc").cast("double"), "class")
    macro = filled.agg(F.avg("auc").alias("auc")).select(F.lit("macro").alias("row"), "auc", F.lit(9).alias("class"))
    return rows.unionByName(macro).orderBy("class").drop("class")


def threshold_grid_values(start: float = 0.2, step: float = 0.025, count: int = 20) -> list[float]:
    """``t_i = start + i * ((start + step) - start)`` in doubles, ``i = 0 .. count-1``.

    The step is formed the way a float range accumulates it, so several values
    fall just below their decimal (``t_8 = 0.39999999999999997``).
    """
    delta = (start + step) - start
    return [start + i * delta for i in range(count)]


def threshold_grid(scored: DataFrame, grid: list[float] | None = None, label: str = "label") -> DataFrame:
    """Macro F1 of the two-threshold decision for every (up_t, down_t) pair of ``grid``.

    One pass over the scored rows counts them by (label, number of grid values
    below ``p_up``, number below ``p_down``): at most ``3 (g+1)^2`` cells
    whatever the data size. Each cell then yields its decision for every grid
    pair, and F1 is aggregated per pair from those few rows.
    """
    grid = grid or threshold_grid_values()
    g = len(grid)
    arr = F.array(*[F.lit(t) for t in grid])

    def above(p: str) -> Column:
        return F.size(F.filter(arr, lambda t: F.col(p) > t))

    cells = scored.groupBy(
        F.col(label).alias("label"), above("p_up").alias("cu"), above("p_down").alias("cd")
    ).agg(F.count(F.lit(1)).alias("rows"))
    pairs = cells.select(
        "label", "cu", "cd", "rows", F.explode(F.sequence(F.lit(0), F.lit(g * g - 1))).alias("pair")
    ).select(
        "label",
        "rows",
        (F.col("pair") / g).cast("int").alias("iu"),
        (F.col("pair") % g).cast("int").alias("id"),
        "cu",
        "cd",
    )
    decided = pairs.withColumn(
        "decision",
        F.when(F.col("cu") > F.col("iu"), F.lit(UP)).when(F.col("cd") > F.col("id"), F.lit(DOWN)).otherwise(F.lit(NEUTRAL)),
    )
    aggs = []
    for c in CLASSES:
        is_l, is_p = F.col("label") == c, F.col("decision") == c
        aggs += [
            F.sum(F.when(is_l & is_p, F.col("rows")).otherwise(0)).alias(f"tp{c}"),
            F.sum(F.when(~is_l & is_p, F.col("rows")).otherwise(0)).alias(f"fp{c}"),
            F.sum(F.when(is_l & ~is_p, F.col("rows")).otherwise(0)).alias(f"fn{c}"),
        ]
    per_pair = decided.groupBy("iu", "id").agg(*aggs)
    f1s, present = [], []
    for c in CLASSES:
        tp, fp, fn = F.col(f"tp{c}"), F.col(f"fp{c}"), F.col(f"fn{c}")
        f1s.append(_ratio(2 * tp, 2 * tp + fp + fn))
        present.append(((tp + fp + fn) > 0).cast("int"))
    n_present = sum(present[1:], present[0])
    total_f1 = sum([f * p for f, p in zip(f1s, present)][1:], f1s[0] * present[0])
    grid_arr = F.array(*[F.lit(t) for t in grid])
    return per_pair.select(
        F.element_at(grid_arr, F.col("iu") + 1).alias("up_t"),
        F.element_at(grid_arr, F.col("id") + 1).alias("down_t"),
        _ratio(total_f1, n_present).alias("f1"),
    )


def best_thresholds(grid_f1: DataFrame, fallback: tuple[float, float] = (0.4, 0.4)) -> DataFrame:
    """The pair with the highest F1 (ties: lowest up_t, then lowest down_t).

    When every F1 is 0 the fallback pair is returned with F1 0.
    """
    best = grid_f1.orderBy(F.desc("f1"), "up_t", "down_t").limit(1)
    zero = F.col("f1") <= 0
    return best.select(
        F.when(zero, F.lit(fallback[0])).otherwise(F.col("up_t")).alias("up_t"),
        F.when(zero, F.lit(fallback[1])).otherwise(F.col("down_t")).alias("down_t"),
        F.when(zero, F.lit(0.0)).otherwise(F.col("f1")).alias("f1"),
    )
