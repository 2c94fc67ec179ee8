"""What customers go through: the stages they reach in order, and the episodes their contacts form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerops.functions import rules as R
from ledgerops.operators.joins import attach_by_key
from ledgerops.operators.metrics import exact_medians, ratio

#: The patient journey; support and other contacts are no part of it.
JOURNEY = tuple(stage for stage in R.LIFECYCLE_STAGES if stage != "6_support")
EPISODE_GAP_HOURS = 72


def journey_contacts(enriched_consultations: DataFrame) -> DataFrame:
    """Each moment at which a customer had a contact in a stage of the journey, once."""
    return enriched_consultations.where(F.col("customer_id").isNotNull() & F.col("lifecycle_stage").isin(*JOURNEY)) \
        .select("customer_id", "lifecycle_stage", F.col("consultation_timestamp").alias("at")).distinct()


def stage_times(contacts: DataFrame) -> DataFrame:
    """Per customer with a first stage, when each stage was reached (columns named by stage, NULL if never).

    A stage is reached at its earliest contact that is not before the moment the
    previous one was reached. Each step is a minimum per customer, combined
    before the shuffle, so a customer with very many contacts is no single task's work.
    """
    stage, at = F.col("lifecycle_stage"), F.col("at")
    first = JOURNEY[0]
    reached = contacts.where(stage == first).groupBy("customer_id").agg(F.min("at").alias(first))
    for previous, current in zip(JOURNEY, JOURNEY[1:]):
        known = reached.columns[1:]
        # Contacts of the first stage keep customers who don't get further.
        rows = attach_by_key(contacts.where(stage.isin(first, current)), reached, "customer_id", "inner")
        reached = rows.groupBy("customer_id").agg(
            *[F.max(c).alias(c) for c in known],
            F.min(F.when((stage == current) & (at >= F.col(previous)), at)).alias(current))
    return reached


def patient_journey_funnel(contacts: DataFrame) -> DataFrame:
    """How many customers reach each stage in order, their share of the stage before, and the median days it took.

    Takes :func:`journey_contacts`, best stored, as every stage reads them. All
    stages have a row, also without customers. Days are whole seconds / 86400.
    """
    waits = [F.struct(F.lit(stage).alias("lifecycle_stage"), F.col(stage).alias("reached"),
                      (R.elapsed_seconds(F.col(before), F.col(stage)).cast("long") if before else F.lit(None).cast("long")).alias("seconds"))
             for before, stage in zip((None, *JOURNEY), JOURNEY)]
    steps = stage_times(contacts).select(F.inline(F.array(*waits))).where("reached is not null")
    counts = steps.groupBy("lifecycle_stage").agg(F.count(F.lit(1)).alias("customers"))
    medians = exact_medians(steps, "lifecycle_stage", "seconds", 86_400)
    every = contacts.sparkSession.createDataFrame([(stage,) for stage in JOURNEY], "lifecycle_stage string")
    rows = every.join(counts, "lifecycle_stage", "left").join(medians, "lifecycle_stage", "left") \
        .withColumn("customers", F.coalesce("customers", F.lit(0).cast("long")))
    in_order = Window.partitionBy().orderBy("lifecycle_stage")  # five rows
    return rows.select("lifecycle_stage", "customers",
                       ratio(F.col("customers"), F.lag("customers").over(in_order)).alias("share_of_previous"),
                       (F.col("median") / 86_400).alias("median_days_from_previous"))


def contact_episodes(enriched_consultations: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """Join a customer's consultations into episodes that a pause of more than ``gap_hours`` separates.

    Consultations of one day always share an episode, as the gap is longer than a day. So they are
    first summed up per customer and day, and the window over a customer sees one row a day,
    however many contacts there were. ``hours_to_full_resolution`` runs from the first contact to
    the last resolution, and is NULL unless every consultation of the episode is resolved.
    """
    if gap_hours < 24:
        raise ValueError("days can only be summed up if the gap is at least 24 hours")
    resolved = F.col("is_resolved") & F.col("resolution_timestamp").isNotNull()
    days = enriched_consultations.where("customer_id is not null").groupBy("customer_id", "consultation_date").agg(
        F.min("consultation_timestamp").alias("start"), F.max("consultation_timestamp").alias("end"),
        F.count(F.lit(1)).alias("n"), F.count_if("is_stuck").alias("stuck"), F.count_if(resolved).alias("resolved"),
        F.max("resolution_timestamp").alias("last_resolution"), F.collect_set("assignee").alias("agents"))
    in_order = Window.partitionBy("customer_id").orderBy("start")
    pause = F.col("start") - F.lag("end").over(in_order)
    begins = F.coalesce(pause > F.make_dt_interval(hours=F.lit(gap_hours)), F.lit(True))
    numbered = days.withColumn("begins", begins).withColumn("episode", F.count_if("begins").over(in_order))
    episodes = numbered.groupBy("customer_id", "episode").agg(
        F.min("start").alias("episode_start"), F.max("end").alias("last_contact"), F.sum("n").alias("consultations"),
        F.sum("stuck").alias("stuck_consultations"), F.sum("resolved").alias("resolved"),
        F.max("last_resolution").alias("last_resolution"),
        F.size(F.array_distinct(F.flatten(F.collect_list("agents")))).cast("long").alias("assignees"))
    hours = R.elapsed_seconds(F.col("episode_start"), F.col("last_resolution")).cast("long") / 3600
    return episodes.select("customer_id", "episode_start", "last_contact", "consultations", "stuck_consultations", "assignees",
                           F.when(F.col("resolved") == F.col("consultations"), hours).alias("hours_to_full_resolution"))
