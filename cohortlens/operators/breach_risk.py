"""How likely an unfinished ticket is to breach its SLA, learnt from finished ones.

Only what is known while a ticket is open is used: what it is about, who handles
it, where, and when it was opened.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.vocab import DONE_STATES

#: Hashed features; the groups, sites and categories of a service desk are far fewer.
FEATURES = 1 << 14
#: Strength of the pull towards the common share, which keeps rare groups from extreme estimates.
PULL = 0.002
#: One finished ticket in so many is kept out of the learning.
HELD_OUT_ONE_IN = 5
_LEAST = 1e-6


def _known_when_open() -> dict[str, Column]:
    opened = F.col("opened_at")
    return {
        "priority": F.col("priority"),
        "category": F.col("category"),
        "assignment_group": F.col("assignment_group"),
        "location": F.col("location"),
        "priority_and_group": F.concat_ws("|", "priority", "assignment_group"),
        "opened_month": F.date_format(opened, "yyyy-MM"),
        "opened_weekday": F.dayofweek(opened).cast("string"),
        "opened_hour": F.hour(opened).cast("string"),
    }


def finished_tickets(clean: DataFrame) -> DataFrame:
    """Tickets to learn from, with ``breached`` and whether they are held out of the learning."""
    done = clean.where(F.col("state").isin(list(DONE_STATES)) & F.col("sla_breached").isNotNull())
    return done.withColumns(
        {
            "breached": (F.col("sla_breached") == "Yes").cast("double"),
            "held_out": F.pmod(F.xxhash64("incident_id"), F.lit(HELD_OUT_ONE_IN)) == 0,
        }
    )


def learn_breach_risk(finished: DataFrame) -> PipelineModel:
    """A logistic regression over the finished tickets that are not held out.

    Equal tickets are counted first, so each step of the learning passes over the
    different kinds of tickets and not over all of them.  One made-up ticket of
    either outcome and without features is added: estimates stay between 0 and 1
    when all tickets ended alike or there are none.
    """
    known = _known_when_open()
    kinds = finished.where(~F.col("held_out")).select("breached", *(c.alias(n) for n, c in known.items()))
    counted = kinds.groupBy("breached", *known).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    either = finished.sparkSession.range(2).select(F.col("id").cast("double").alias("breached"), F.lit(1.0).alias("weight"))
    rows = counted.unionByName(either, allowMissingColumns=True)
    hasher = FeatureHasher(inputCols=list(known), outputCol="features", numFeatures=FEATURES)
    regression = LogisticRegression(
        featuresCol="features", labelCol="breached", weightCol="weight", regParam=PULL, maxIter=50, standardization=False
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(rows))])


def with_breach_probability(clean: DataFrame, model: PipelineModel) -> DataFrame:
    """Clean tickets with ``breach_probability``, above 0 and below 1."""
    known = _known_when_open()
    others = [c for c in clean.columns if c not in known]
    scored = model.transform(clean.select(*others, *(c.alias(n) for n, c in known.items())))
    chance = vector_to_array("probability")[1]
    return scored.select(*clean.columns, F.greatest(F.least(chance, F.lit(1 - _LEAST)), F.lit(_LEAST)).alias("breach_probability"))


def unfinished_tickets(clean: DataFrame) -> DataFrame:
    return clean.where(~F.coalesce(F.col("state").isin(list(DONE_STATES)), F.lit(False)))


def held_out_loss(finished: DataFrame, model: PipelineModel) -> DataFrame:
    """One row: the held-out tickets, the model's mean logarithmic loss on them, and that of always giving the common share."""
    share = finished.agg(F.avg(F.when(~F.col("held_out"), F.col("breached"))).alias("share"))

    def loss(chance: Column) -> Column:
        return -F.ln(F.when(F.col("breached") == 1, chance).otherwise(1 - chance))

    scored = with_breach_probability(finished.where("held_out"), model)
    figures = scored.agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("breached").alias("_breached"), F.avg(loss(F.col("breach_probability"))).alias("log_loss")
    )
    both = figures.withColumn("_one", F.lit(1)).join(share.withColumn("_one", F.lit(1)), "_one")
    common = -(F.col("_breached") * F.ln("share") + (1 - F.col("_breached")) * F.ln(1 - F.col("share")))
    return both.select("tickets", "log_loss", common.alias("log_loss_of_common_share"))
