"""Mixing sources by weights that change over the course of training. Everything here is built-in expressions.

A source's schedule is its weights at evenly spaced times from the start of training (0) to its end (1), joined by
straight lines. The integral of the schedule sets the source's target. Its running integral says how many of the
source's words training has demanded by any time, and the inverse of that gives each document its position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.words import extract_words
from bankmart.operators.frames import null_safe_join
from bankmart.operators.lookup import join_lookups
from bankmart.operators.ordered import with_running_totals
from bankmart.sources.scratch import materialize


def assign_schedules_round_robin(
    documents: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Gives each `source`, in code point order with null last, the next schedule of a cycle as its `weights`."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    counted = sources.withColumns({"is_null": F.isnull("source"), "sources": F.lit(1)})
    schedules = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in cycle)
    )
    return with_running_totals(counted, [], ["is_null", "source"], "sources").select(
        "source",
        F.get(schedules, (F.col("sources_before") % len(cycle)).cast("int")).alias(
            "weights"
        ),
    )


def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Decides how often and when training sees each document, given the `weights` of each `source` over time.

    The sources divide `share` of all words by their mean weights. No target exceeds `max_epochs` times its source's
    words; the excess goes to the other sources by weight. A source is read in a seeded shuffle, again and again,
    and a whole document is taken if its middle comes before the target. So a target is missed by half a document
    at most, and reruns agree.

    Returns each document's `doc_id`, `source`, `size` in words, number of `rows`, `source_size`, `target` and the
    `positions` from 0 to 1 of its uses. Rows that agree in id, source and size are one document and are taken
    together; null is an id and a source like any other. A null or empty text has size 0 and is never taken. Missing
    schedules and null or negative weights count as zero, and other columns are ignored.
    """
    # As a struct, the null source equals itself in joins.
    sizes = materialize(
        documents.groupBy(*_document_metadata_columns())
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {"origin": F.struct("source"), "words": F.col("size") * F.col("rows")}
        )
    )
    shuffled = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    queued = with_running_totals(
        shuffled, ["origin"], ["draw", "doc_id", "size"], "words"
    )
    demands = _compute_source_targets(sizes, schedules, share, max_epochs)

    target = F.col("target")
    source_size = F.col("source_size")
    middle = F.col("words_before") + F.col("words") / 2
    epochs = F.when(F.col("words") > 0, F.ceil((target - middle) / source_size))
    positions = F.transform(
        F.sequence(F.lit(0), epochs - 1),
        lambda epoch: _inverse_schedule_cdf((middle + epoch * source_size) / target),
    )
    return join_lookups(queued, {"origin": demands}, row_id="draw").select(
        "doc_id",
        "source",
        "size",
        "rows",
        "source_size",
        "target",
        F.when(epochs > 0, positions).otherwise(F.array()).alias("positions"),
    )


def compute_training_order(plan: DataFrame) -> DataFrame:
    """A row of the plan for each use of a document, with its `position` and `start`, the words that precede it."""
    uses = plan.withColumns(
        {"position": F.explode("positions"), "words": F.col("size") * F.col("rows")}
    )
    ordered = with_running_totals(
        uses.drop("positions"), [], ["position", "doc_id", "source", "size"], "words"
    )
    return ordered.withColumnRenamed("words_before", "start").drop(
        "words", "words_total"
    )


def arrange_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: each row once for each of its positions, range-sorted by position, its columns unchanged.

    Ties in position go to the smaller `doc_id`.
    """
    keys = ["doc_id", "source", "size"]
    uses = plan.filter(F.size("positions") > 0).select(*keys, "positions")
    return (
        null_safe_join(
            documents.select(
                *_document_metadata_columns(), F.struct("*").alias("document")
            ),
            uses,
            keys,
        )
        .withColumn("position", F.explode("positions"))
        .orderBy("position", *keys)
        .select("document.*")
    )


def _document_metadata_columns() -> list[Column]:
    size = F.size(extract_words(F.col("text").cast("string"))).cast("bigint")
    return [
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        size.alias("size"),
    ]


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Each source's size and target, its `weights`, and their `integrals` up to each of their times."""
    given = schedules.groupBy(
        F.struct(F.col("source").cast("string").alias("source")).alias("origin")
    ).agg(F.max(F.col("weights").cast("array<double>")).alias("weights"))
    weights = F.col("weights")
    at_least_two = F.when(F.size(weights) > 1, weights).otherwise(
        F.array_repeat(F.get(weights, 0), 2)
    )

    def add_trapezoid(integrals: Column, step: Column) -> Column:
        return F.array_append(
            integrals,
            F.get(integrals, step - 1) + (weights[step - 1] + weights[step]) / 2,
        )

    sources = materialize(
        sizes.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(given, "origin", "left")
        .withColumn(
            "weights",
            F.transform(at_least_two, lambda weight: F.greatest(weight, F.lit(0.0))),
        )
        .withColumn(
            "integrals",
            F.aggregate(
                F.sequence(F.lit(1), F.size(weights) - 1), F.lit([0.0]), add_trapezoid
            ),
        )
        .withColumn("weight", F.array_max("integrals") / (F.size(weights) - 1))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    (all_words,) = sources.agg(F.zeroifnull(F.sum("source_size"))).first()

    # Sources reach their caps in the order of cap per weight. Supposing that just the first n are capped gives too
    # few words per weight unless it is true, so the true figure is the highest over all n.
    weighted = sources.filter("weight > 0").selectExpr(
        "origin", "cap", "weight", "cap / weight AS room"
    )
    per_weight = F.try_divide(
        share * all_words - F.col("cap_before"),
        F.col("weight_total") - F.col("weight_before"),
    )
    (level,) = (
        with_running_totals(weighted, [], ["room", "origin"], "cap", "weight")
        .agg(F.max(per_weight))
        .first()
    )
    target = F.least("cap", F.col("weight") * (level or 0.0))
    return sources.select(
        "origin", "source_size", target.alias("target"), "weights", "integrals"
    )


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """When a source has been asked for this fraction of its target. Between two weights, demand is quadratic."""
    weights = F.col("weights")
    integrals = F.col("integrals")
    area = fraction * F.array_max(integrals)
    step = (
        F.greatest(
            F.size(F.filter(integrals, lambda reached: reached < area)), F.lit(1)
        )
        - 1
    )
    rest = area - integrals[step]
    weight = weights[step]
    slope = F.coalesce(F.get(weights, step + 1), weight) - weight
    into_step = F.try_divide(
        2 * rest,
        weight + F.sqrt(F.greatest(weight * weight + 2 * slope * rest, F.lit(0.0))),
    )
    return (step + F.zeroifnull(into_step)) / (F.size(weights) - 1)
