"""A delivery job whose recoverer hands failures to an outside system, stopped midway and restarted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bouncer.plans import delivery
from bouncer.plans.jobs import JobSinks, booking_records, output_limit, run_delivery_job
from bouncer.plans.workspace import run_folder
from bouncer.sources.handover import POSITION, AppendOnlyStore, Handover

class StoppedMidway(RuntimeError):
    """Raised to stop a run when its recoverer has handed over some of a batch's failures."""


def first_half_only(handover: Handover):
    """``handover``, but it stops after about half of a batch's failures; used to rehearse a crash and a restart."""

    def publish(failed: DataFrame, batch_id) -> None:
        place = F.xxhash64(*POSITION)
        middle = failed.agg(F.percentile_approx(place, 0.5)).first()[0]
        handover(failed.where(place <= F.lit(middle)), batch_id)
        raise StoppedMidway(f"stopped within batch {batch_id}")

    return publish


def recoverer_handover_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the recoverer job inside its batch, restart it, and return all that the outside system received, with the run that sent it."""
    root = run_folder(spark, "recoverer-handover-restart")
    records, limit, sinks = booking_records(spark, folder), output_limit(spark, folder), JobSinks.under(root)

    def handover(run: int) -> Handover:
        return Handover(AppendOnlyStore(f"{root}/received", run), f"{root}/ledger")

    try:
        run_delivery_job(records, delivery.recoverer(first_half_only(handover(1))), limit, sinks)
    except StoppedMidway:
        run_delivery_job(records, delivery.recoverer(handover(2)), limit, sinks)
    received = AppendOnlyStore(f"{root}/received", 2).read(spark)
    return received.withColumnsRenamed({f"source_{c}": c for c in ("topic", "partition", "offset")})
