"""Which new addresses will turn out bots, judged by their first five events.

No threshold can trip on five events, so this is a learned estimate: a logistic
regression on how fast the events came, how many were clicks and how many
categories they touched. The address itself is no evidence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.timecols import micros
from botwatch.operators.windowed import is_click, is_view
from botwatch.session import materialize

FIRST_EVENTS = 5
FOLDS = 3
FEATURES = ["span", "shortest_gap", "longest_gap", "clicks", "views", "all_clicks", "no_clicks", "categories", "fast_clicks"]


def first_events(events: DataFrame) -> DataFrame:
    """(ip, ``FEATURES``) of every address with at least five events, from the first five to arrive.

    The ranks cut each address to five events in every task before anything is
    shuffled, so a busy address costs no more than a quiet one.
    """
    order = Window.partitionBy("ip").orderBy("arrival_time", "partition", "offset")
    first = events.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= FIRST_EVENTS)
    per_ip = first.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(micros(F.col("arrival_time")))).alias("at"),
        F.count_if(is_click(F.col("event_type"))).alias("clicks"), F.count_if(is_view(F.col("event_type"))).alias("views"),
        F.count_distinct("category_id").alias("categories")).where(F.col("n") == FIRST_EVENTS)
    gaps = F.zip_with(F.slice("at", 2, FIRST_EVENTS - 1), F.slice("at", 1, FIRST_EVENTS - 1), lambda later, earlier: later - earlier)
    span = F.log1p(F.element_at("at", -1) - F.element_at("at", 1))
    return per_ip.withColumns({
        "span": span, "shortest_gap": F.log1p(F.array_min(gaps)), "longest_gap": F.log1p(F.array_max(gaps)),
        "all_clicks": (F.col("clicks") == FIRST_EVENTS).cast("int"), "no_clicks": (F.col("clicks") == 0).cast("int"),
        "fast_clicks": F.col("clicks") * span}).select("ip", *FEATURES)


def trained_model(examples: DataFrame) -> PipelineModel:
    """A model of ``flagged`` from examples (``FEATURES``, flagged).

    Two made-up examples of little weight stand for both outcomes, so a day without
    bots, or without anything else, still gives a model.
    """
    columns = [F.col(c).cast("double").alias(c) for c in FEATURES]
    rows = examples.select(*columns, F.col("flagged").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    assumed = examples.sparkSession.createDataFrame([(0.0,) * len(FEATURES) + (label, 1e-3) for label in (0.0, 1.0)], rows.schema)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50)]).fit(rows.union(assumed))


def warning_scores(model: PipelineModel, addresses: DataFrame) -> DataFrame:
    """``addresses`` (``FEATURES`` and more) with ``score``, the estimate that they turn out bots."""
    return model.transform(addresses).withColumn("score", vector_to_array("probability")[1]).select(*addresses.columns, "score")


def early_bot_warning(events: DataFrame, flagged: DataFrame, model_folder: str) -> DataFrame:
    """(ip, score, flagged) of every address with five events; ``flagged`` lists the known bots.

    Addresses are scored by models that were trained without them. One trained on all
    of them is saved in ``model_folder`` for addresses seen later.
    """
    known = flagged.select("ip").distinct().withColumn("flagged", F.lit(True))
    examples = materialize(first_events(events).join(known, "ip", "left").fillna(False, ["flagged"])
                           .withColumn("fold", F.pmod(F.xxhash64("ip"), F.lit(FOLDS))), "first_events")
    trained_model(examples).save(model_folder)
    scored = [warning_scores(trained_model(examples.where(F.col("fold") != k)), examples.where(F.col("fold") == k)) for k in range(FOLDS)]
    return reduce(DataFrame.union, scored).select("ip", "score", "flagged")
