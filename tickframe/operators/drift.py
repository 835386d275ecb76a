"""How far model inputs have drifted from the values a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import cut_lineage

BINS = 10

# Half the width, as a share of the rows, of the bracket searched for a cut point; five times the sketch's error.
SLACK = 0.0005


def cut_points(values: DataFrame) -> DataFrame:
    """``input`` and ``cuts``: the values at positions ``ceil(i n / 10)``, i = 1 to 9, of each input's ordered values.

    A quantile sketch brackets every cut point, and only the few values inside
    a bracket are ranked, so the cut points are exact and no input is sorted whole.
    """
    shares = [i / BINS for i in range(1, BINS)]
    lows, highs = (F.percentile_approx("value", [s + by for s in shares], 10_000) for by in (-SLACK, SLACK))
    brackets = cut_lineage(values.groupBy("input").agg(F.count("*").alias("n"), lows.alias("lows"), highs.alias("highs")))
    near, value = values.join(F.broadcast(brackets), "input"), F.col("value")
    below = near.groupBy("input").agg(F.array(*(F.count_if(value < F.get("lows", F.lit(i))) for i in range(BINS - 1))).alias("below"))
    around = F.filter(F.sequence(F.lit(0), F.lit(BINS - 2)), lambda i: value.between(F.get("lows", i), F.get("highs", i)))
    inside = near.select("input", "n", "value", F.explode(around).alias("i")).groupBy("input", "n", "i", "value").agg(F.count("*").alias("rows"))
    position = F.get("below", F.col("i")) + F.sum("rows").over(Window.partitionBy("input", "i").orderBy("value"))
    ranked = inside.join(F.broadcast(below), "input").withColumn("position", position)
    reached = ranked.where(F.col("position") >= F.ceil((F.col("i") + 1) * F.col("n") / BINS))
    return reached.groupBy("input", "i").agg(F.min("value").alias("cut")).groupBy("input").agg(F.sort_array(F.collect_list("cut")).alias("cuts"))


def stability_index(old: Column, new: Column) -> Column:
    """Population stability index of two arrays of bin counts; an empty bin counts as a share of 0.0001."""

    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x)
        return F.transform(counts, lambda x: F.when(x == 0, 0.0001).otherwise(x / total))

    terms = F.zip_with(shares(new), shares(old), lambda m, t: (m - t) * F.ln(m / t))
    return F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)


def monthly_drift(rows: DataFrame, inputs: list[str]) -> DataFrame:
    """``month``, ``input``, ``rows`` and ``drift`` of the test rows, against the train rows.

    ``rows`` has ``date``, ``split`` (``train`` or ``test``) and the inputs, which
    must not be null. Bins are tenths of the train values.
    """
    pairs = F.stack(F.lit(len(inputs)), *(x for c in inputs for x in (F.lit(c), F.col(c)))).alias("input", "value")
    values = rows.select(F.trunc("date", "month").alias("month"), "split", pairs)
    cuts = cut_lineage(cut_points(values.where("split = 'train'").select("input", "value")))
    # An input has one row of nine cut points.
    placed = values.join(F.broadcast(cuts), "input").withColumn("bin", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
    counts = F.array(*(F.count_if(F.col("bin") == b) for b in range(BINS)))
    trained = placed.where("split = 'train'").groupBy("input").agg(counts.alias("old"))
    months = placed.where("split = 'test'").groupBy("month", "input").agg(F.count("*").alias("rows"), counts.alias("new"))
    return months.join(F.broadcast(trained), "input").select("month", "input", "rows", stability_index(F.col("old"), F.col("new")).alias("drift"))
