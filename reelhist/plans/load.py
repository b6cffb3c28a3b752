"""Loading runs into the stored catalog, membership and metric tables.

``load_run`` applies one collector run to a store, in the loader's order:
new catalog rows, then the membership table, then the metric rows (new and
changed rows first, carried-forward rows after them), and publishes the run
only when all three are written.  A published run is never applied again,
so rerunning a load changes nothing, and a load that stopped midway is
simply redone under a new attempt.

``backfill`` builds the same tables for many runs at once without a loop
over runs (see ``operators.history`` and ``operators.membership``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhist import schemas
from reelhist.functions.text import own_video_id
from reelhist.operators import catalog as cat
from reelhist.operators import history as hist
from reelhist.operators import ledger
from reelhist.operators import membership as mem
from reelhist.operators import metrics as met
from reelhist.operators import snapshot as snap
from reelhist.sources.store import REBUILT, ParquetStore


@dataclass
class Inputs:
    """The raw loader inputs as DataFrames."""

    manifest: DataFrame
    files: DataFrame
    rows: DataFrame
    rules: DataFrame

    def snapshot(self) -> DataFrame:
        """The snapshot rows of all runs, with keys in place of texts."""
        return snap.slim_snapshot(self.manifest, self.files, self.rows)

    def before(self, run_id: str) -> "Inputs":
        """The inputs as they stood before ``run_id``: earlier manifest runs only."""
        return Inputs(self.manifest.where(F.col("run_id") < F.lit(run_id)), self.files,
                      self.rows, self.rules)

    def without(self, run_id: str) -> "Inputs":
        """The inputs as if ``run_id`` had never been collected."""
        return Inputs(self.manifest.where(F.col("run_id") != F.lit(run_id)), self.files, self.rows, self.rules)

    def with_own_ids(self) -> "Inputs":
        """The inputs with one id per video, whatever parameters its links carry."""
        return replace(self, rows=self.rows.withColumn("yt_reel_id", own_video_id("url")))


def backfill(store: ParquetStore, inputs: Inputs) -> None:
    """Load every run of ``inputs`` into an empty store as one published batch."""
    base = store.pinned()
    if base.published():
        raise ValueError("the store already holds runs; load further ones with load_run")
    if not base.publish(*_write_all(base, inputs)):
        raise RuntimeError("another load was published meanwhile; nothing was changed")


def undo_run(store: ParquetStore, inputs: Inputs, run_id: str) -> bool:
    """Take a loaded run back out of all tables; whether there was anything to undo.

    Every later run compares itself with the rows before it and keeps removed
    flags, so the tables are built anew from the other loaded runs and
    replace the old ones at once.  The run is logged as undone, and later loads
    skip it.
    """
    while True:
        base = store.pinned()
        loaded = base.published()
        if run_id not in loaded:
            return False
        kept = inputs.without(run_id).manifest.where(F.col("run_id").isin(list(loaded)))
        runs, attempt = _write_all(base, Inputs(kept, inputs.files, inputs.rows, inputs.rules))
        if base.publish(runs, attempt, REBUILT, (run_id,)):
            return True


def repair_links(store: ParquetStore, inputs: Inputs) -> None:
    """Reunite videos that the store holds under several ids, because their links carried parameters.

    A video's old views were counted again as the gains of each further id, so all tables are
    built anew from the loaded runs and replace the old ones at once.  Later
    loads must take ``inputs.with_own_ids()`` too.
    """
    own = inputs.with_own_ids()
    while True:
        base = store.pinned()
        kept = own.manifest.where(F.col("run_id").isin(list(base.published())))
        if base.publish(*_write_all(base, replace(own, manifest=kept)), REBUILT):
            return


def compact(store: ParquetStore, metrics: Callable[[DataFrame], DataFrame] = lambda stats: stats) -> None:
    """Write the tables of many loads anew as one batch, so that reading them opens few files for each date.

    ``metrics`` may change the metric table on the way, as ``operators.metrics.thin`` does; it must keep each
    video's last row.  The loaded runs stay the same.  If a load is published meanwhile,
    the work starts again from the new state.
    """
    while True:
        base = store.pinned()
        runs = sorted(base.published())
        if not runs:
            return
        attempt = base.start(runs)
        base.write_catalog(base.catalog().hint("rebalance"), attempt)
        base.write_membership(base.membership(), attempt)
        base.write_metrics(metrics(base.metrics()), attempt)
        base.write_latest(base.latest(), attempt)
        base.write_skipped(base.skipped().hint("rebalance"), attempt)
        if base.publish(runs, attempt, REBUILT):
            return


def _write_all(store: ParquetStore, inputs: Inputs) -> tuple[list[str], str]:
    """Write the tables that all runs of ``inputs`` give; return the runs and the unpublished attempt."""
    runs = sorted(r["run_id"] for r in inputs.manifest.select("run_id").distinct().collect())
    attempt = store.start(runs)
    snapshot_df = store.stage(inputs.snapshot(), attempt, "snapshot")
    store.write_catalog(cat.as_catalog(cat.backfill_catalog(snapshot_df, inputs.rules, inputs.rows)), attempt)
    chan = mem.channel_runs(snapshot_df, inputs.manifest, inputs.files, inputs.rows)
    store.write_membership(mem.history(snapshot_df, chan), attempt)
    store.write_metrics(hist.replay(inputs.manifest, inputs.files, inputs.rows), attempt)
    store.write_latest(met.latest_rows(store.attempt_metrics(attempt)), attempt)
    store.write_skipped(_skipped(inputs), attempt)
    return runs, attempt


def _skipped(inputs: Inputs) -> DataFrame:
    lines = ledger.line_outcomes(inputs.manifest, inputs.files, inputs.rows)
    return ledger.skipped(lines, inputs.rows)


ACTIONS = ["catalog_insert", "membership_open", "membership_close", "metric_new",
           "metric_existing", "metric_removed", "file_problem"]


@dataclass
class RunResult:
    """What one load appended or changed; zero counts when nothing was done."""

    run_id: str
    applied: bool
    metric_rows: DataFrame
    counts: dict


def load_run(store: ParquetStore, inputs: Inputs, run_id: str) -> RunResult:
    """Apply one run to the store and publish it (a published or undone run is skipped).

    Bad lines, files and rows are skipped and written to the store's table of skipped
    items; the rest of the run still loads.  If another load is published meanwhile,
    this one starts again from the new state.
    """
    spark = inputs.manifest.sparkSession
    run = Inputs(inputs.manifest.where(F.col("run_id") == F.lit(run_id)), inputs.files, inputs.rows, inputs.rules)
    while True:
        base = store.pinned()
        if run_id in base.published() or run_id in base.undone():
            counts = dict.fromkeys(ACTIONS, 0)
            counts["file_problem"] = snap.snapshot_problems(run.manifest, run.files, run.rows).count()
            return RunResult(run_id, False, spark.createDataFrame([], schemas.METRICS), counts)
        attempt = base.start([run_id])
        counts = _write_run(base, run, attempt)
        if base.publish([run_id], attempt):
            return RunResult(run_id, True, store.attempt_metrics(attempt), counts)


def _write_run(store: ParquetStore, run: Inputs, attempt: str) -> dict[str, int]:
    """Write the tables of an attempt to load one run; return what changed, counted while writing.

    Of the metric history only the dates that the run itself writes are read.
    """
    run_snapshot = store.stage(run.snapshot(), attempt, "snapshot")
    seen = {name: Observation() for name in ("catalog", "members", "observed", "carried", "skipped")}

    new_catalog = cat.as_catalog(cat.run_catalog_rows(run_snapshot, store.catalog(), run.rules, run.rows))
    store.write_catalog(new_catalog.observe(seen["catalog"], F.count("*").alias("n")), attempt)

    chan = mem.channel_runs(run_snapshot, run.manifest, run.files, run.rows)
    members = mem.apply_run(run_snapshot, chan.drop("run_id"), store.membership(), with_change=True)
    store.write_membership(mem.as_membership(members.observe(
        seen["members"], *(F.count_if(F.col("change") == c).alias(c) for c in (mem.OPENED, mem.CLOSED)))), attempt)

    latest = store.latest()
    dates = [r["data_date"] for r in run_snapshot.select("data_date").distinct().collect()]
    observed = met.run_metric_rows(snap.video_observations(run_snapshot), latest, stored=store.metrics(dates), with_kind=True)
    store.write_metrics(observed.observe(seen["observed"], *(F.count_if(F.col("kind") == k).alias(k) for k in (hist.NEW, hist.EXISTING)))
                        .drop("kind"), attempt)

    written = store.attempt_metrics(attempt)
    run_date = snap.run_dates(run.manifest, run.files).agg(F.max("run_date")).first()[0]
    before = latest.agg(F.max("data_date")).first()[0]
    newest = max((d for d in [*dates, before] if d is not None), default=None)
    day = lambda d: F.lit(d).cast("date")
    stored = store.metrics([run_date] if run_date else []).unionByName(written)
    state = store.stage(met.latest_rows(latest, written), attempt, "latest")
    carried = met.carry_forward(state, day(run_date), stored=stored, newest=day(newest))
    store.write_metrics(carried.observe(seen["carried"], F.count("*").alias("n")), attempt, mode="append")
    store.write_latest(met.latest_rows(latest, store.attempt_metrics(attempt)), attempt)

    file_problem = (F.col("item") == "line") & (F.col("reason") != "not OK")
    store.write_skipped(_skipped(run).observe(seen["skipped"], F.count_if(file_problem).alias("n")), attempt)
    return {
        "catalog_insert": seen["catalog"].get["n"],
        "membership_open": seen["members"].get[mem.OPENED], "membership_close": seen["members"].get[mem.CLOSED],
        "metric_new": seen["observed"].get[hist.NEW], "metric_existing": seen["observed"].get[hist.EXISTING],
        "metric_removed": seen["carried"].get["n"], "file_problem": seen["skipped"].get["n"],
    }


def load_summary(result: RunResult) -> DataFrame:
    """Counts of what a load changed, one row per action (zero counts kept)."""
    spark = result.metric_rows.sparkSession
    return spark.createDataFrame([(a, int(result.counts[a])) for a in ACTIONS],
                                 "action string, n long")
