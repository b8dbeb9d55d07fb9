"""Streaming jobs over arriving census forms and survey responses.

* ``weekly_label_counts``: running label counts per interview week.  Late
  forms update their own (earlier) week: there is no watermark, and the
  state is one counter per week and label.
* ``feature_counts``: the feature-value-label count table of the labelled
  forms seen so far, kept in the state store.
* ``live_gain_ratio``: after every trigger, every feature's gain ratio
  recomputed from the complete running count table (never from rows).
* ``tree_refit``: the running count of each distinct (features, label)
  combination among training forms is a sufficient statistic for the tree;
  after every trigger the tree is refitted from it and its node table written.
* ``response_scores``: each distinct response scored once with a tree fitted
  before the stream starts, whatever its delay; the response ids already
  scored live in the state store, so restarts do not repeat them.
* ``model_monitor``: every arriving labelled form scored and appended, with the
  confusion counts of each week, to see when the tree needs refitting.
* ``tract_day_counts``: distinct on-time responses per tract and UTC
  submission day.  Rows later than the allowed delay go to a side table with
  their delay.  A watermark on the submission time bounds the state.

Every job returns its started queries; ``run_until_done`` waits for them.
The folders under ``checkpoint_dir`` hold offsets and state; the sink folder
holds one idempotent output folder per micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gainwood.functions.expressions import hash_split, monday_of, utc_date
from gainwood.operators.metrics import COUNT_COLUMNS, confusion_by_group, with_metrics
from gainwood.operators.prepare import bucketize
from gainwood.operators.stats import count_table_scores
from gainwood.operators.tree import TreeModel, fit_trees, walk
from gainwood.session import cut_lineage, remove_written
from gainwood.streaming.sinks import BatchTable, latest_batch, latest_per_key, start

SCORE_COLUMNS = ["feature", "cond_entropy", "gain", "split_info", "gain_ratio"]


def _labelled(stream: DataFrame, label_col: str) -> DataFrame:
    return stream.where(F.col(label_col).isNotNull() & (F.col(label_col) != F.lit("")))


def _long_cells(stream: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), F.col(f).cast("string").alias("value"))
            for i, f in enumerate(features)
        ]
    )
    return stream.select(F.col(label_col).alias("label"), F.inline(pairs))


# ---------------------------------------------------------------------------
# running label counts per interview week


def weekly_label_counts(stream: DataFrame, checkpoint_dir: str, sink_dir: str, time_col: str = "interviewed_at",
                        label_col: str = "income", trigger: dict | None = None) -> list[StreamingQuery]:
    """Rows per (Monday of the UTC interview week, label as stored); NULLs are groups of their own."""
    week = monday_of(utc_date(F.col(time_col)))
    counts = stream.groupBy(week.alias("week"), F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return [start(counts, "weekly_label_counts", f"{checkpoint_dir}/counts", "update", BatchTable(sink_dir), trigger)]


def weekly_label_counts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_per_key(BatchTable(sink_dir).read(spark), ["week", "label"], ["n"])


# ---------------------------------------------------------------------------
# running count table and gain ratio


def feature_counts(stream: DataFrame, features: Sequence[str], checkpoint_dir: str, sink_dir: str,
                   label_col: str = "income", trigger: dict | None = None) -> list[StreamingQuery]:
    """Labelled rows by (feature, value, label), kept up to date as rows arrive."""
    cells = _long_cells(_labelled(stream, label_col), features, label_col)
    counts = cells.groupBy("feature", "position", "value", "label").agg(F.count(F.lit(1)).alias("n"))
    return [start(counts, "feature_counts", f"{checkpoint_dir}/counts", "update", BatchTable(sink_dir), trigger)]


def feature_counts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_per_key(BatchTable(sink_dir).read(spark), ["feature", "position", "value", "label"], ["n"])


def live_gain_ratio(stream: DataFrame, features: Sequence[str], checkpoint_dir: str, sink_dir: str,
                    label_col: str = "income", trigger: dict | None = None) -> list[StreamingQuery]:
    """After every trigger, a snapshot of every feature's scores from the whole running count table.

    The count table is re-emitted whole (complete mode); its size is bounded
    by the features' vocabularies, not by the rows streamed.
    """
    cells = _long_cells(_labelled(stream, label_col), features, label_col)
    counts = cells.groupBy("feature", "position", "value", "label").agg(F.count(F.lit(1)).alias("n"))

    def scores(batch: DataFrame, _batch_id: int) -> DataFrame:
        return count_table_scores(batch, len(features)).select("position", *SCORE_COLUMNS)

    sink = BatchTable(sink_dir, scores)
    return [start(counts, "live_gain_ratio", f"{checkpoint_dir}/counts", "complete", sink, trigger)]


def live_gain_ratio_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_batch(BatchTable(sink_dir).read(spark)).select(*SCORE_COLUMNS)


# ---------------------------------------------------------------------------
# tree refitted from streamed counts


def tree_refit(stream: DataFrame, features: Sequence[str], checkpoint_dir: str, sink_dir: str,
               id_col: str = "person_id", label_col: str = "income", seed: int = 1, max_depth: int = 7,
               min_samples_leaf: int = 1, min_gain_ratio: float = 0.0,
               trigger: dict | None = None) -> list[StreamingQuery]:
    """Refit the gain-ratio tree on the training forms seen so far after every trigger.

    The state is the count of each distinct (features, label) combination of
    training rows; every tree statistic is a sum of these counts, so the
    refit equals a batch fit over all rows seen.  Each refit writes the whole
    node table as that batch's output.
    """
    train = _labelled(stream, label_col).where(hash_split(F.col(id_col), seed) == F.lit("train"))
    combos = train.groupBy(*features, label_col).agg(F.count(F.lit(1)).alias("_n"))

    def refit(batch: DataFrame, _batch_id: int) -> DataFrame:
        counts = cut_lineage(batch, "stream-rows")  # the fit reads them twice, the state is read once
        model = fit_trees(counts, list(features), label_col, max_depth, min_samples_leaf, min_gain_ratio,
                          weight_col="_n")
        remove_written(batch.sparkSession, counts)
        return model.node_table()

    sink = BatchTable(sink_dir, refit)
    return [start(combos, "tree_refit", f"{checkpoint_dir}/combos", "complete", sink, trigger)]


def tree_refit_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The node table of the latest refit."""
    return latest_batch(BatchTable(sink_dir).read(spark))


# ---------------------------------------------------------------------------
# scoring arriving responses


def response_scores(stream: DataFrame, model: TreeModel, cuts: Mapping[str, tuple], features: Sequence[str],
                    checkpoint_dir: str, sink_dir: str, id_col: str = "response_id",
                    keep_cols: Sequence[str] = ("submitted_at",), trigger: dict | None = None) -> list[StreamingQuery]:
    """Score each distinct response once, appending ``id_col``, ``keep_cols`` and ``predicted``.

    Copies of a response are dropped by a stateful de-duplication on the id
    with no watermark, so a copy arriving any time later, or after a
    restart, is still recognised.  Binning uses the training cuts as
    literals; the tree walk joins each micro-batch to the fitted node table.
    """
    fresh = stream.dropDuplicates([id_col])
    keep = [id_col, *keep_cols]

    def score(batch: DataFrame, _batch_id: int) -> DataFrame:
        binned = bucketize(batch, dict(cuts)).select(*keep, *features)
        return walk(model, binned, keep, paths=False).select(*keep, "predicted")

    sink = BatchTable(sink_dir, score)
    return [start(fresh, "response_scores", f"{checkpoint_dir}/scores", "append", sink, trigger)]


def response_scores_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return BatchTable(sink_dir).read(spark).drop("batch_id")


# ---------------------------------------------------------------------------
# watching a fitted tree


def model_monitor(stream: DataFrame, model: TreeModel, cuts: Mapping[str, tuple], features: Sequence[str],
                  checkpoint_dir: str, scored_dir: str, weeks_dir: str, positive: str, negative: str,
                  id_col: str = "person_id", time_col: str = "received_at", label_col: str = "income",
                  trigger: dict | None = None) -> list[StreamingQuery]:
    """Score each labelled form with a fixed tree and count right and wrong predictions by week.

    Each micro-batch writes its scored forms under ``scored_dir`` and then, from these, its counts per Monday
    of the UTC week of ``time_col`` under ``weeks_dir``.  Both folders are named by the batch and overwritten when
    a restarted query repeats it, so no form is lost or counted twice, and no state is kept.
    """
    scored, weeks = BatchTable(scored_dir), BatchTable(weeks_dir)

    def score(batch: DataFrame, batch_id: int) -> None:
        rows = bucketize(batch, dict(cuts)).select(id_col, time_col, F.col(label_col).alias("actual"), *features)
        scored(walk(model, rows, [id_col, time_col, "actual"], paths=False).select(id_col, time_col, "actual", "predicted"), batch_id)
        written = batch.sparkSession.read.schema(f"{id_col} bigint, {time_col} timestamp, actual string, predicted string").parquet(f"{scored.root}/batch_id={batch_id}")
        counts = confusion_by_group(written.withColumn("week", monday_of(utc_date(F.col(time_col)))), ["week"], "actual", "predicted", positive, negative, extra=[F.count(F.lit(1)).alias("n_rows")])
        weeks(counts.select("week", "n_rows", *COUNT_COLUMNS), batch_id)

    return [start(_labelled(stream, label_col), "model_monitor", f"{checkpoint_dir}/monitor", "append", score, trigger)]


def model_monitor_result(spark: SparkSession, weeks_dir: str) -> DataFrame:
    """Counts and metrics of every week with scored forms."""
    sums = BatchTable(weeks_dir).read(spark).groupBy("week").agg(*[F.sum(c).alias(c) for c in ("n_rows", *COUNT_COLUMNS)])
    return with_metrics(sums)


# ---------------------------------------------------------------------------
# distinct on-time responses per tract and day


def _delay_seconds(arrived: Column, submitted: Column) -> Column:
    return F.unix_micros(arrived) - F.unix_micros(submitted)


def tract_day_counts(stream: DataFrame, checkpoint_dir: str, sink_dir: str, late_dir: str,
                     late_after_days: int = 14, id_col: str = "response_id", group_col: str = "tract_id",
                     event_col: str = "submitted_at", arrival_col: str = "arrived_at",
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Distinct on-time ids per (group, UTC day of the event); late rows set aside with their delay.

    A row is late when it arrives more than ``late_after_days`` after its
    event time.  On-time rows carry a watermark of the same delay on the
    event time: when rows come in arrival order, no on-time row is ever
    behind it, and it lets Spark drop the de-duplication and count state of
    days that can no longer change.
    """
    limit = F.lit(late_after_days * 86_400 * 1_000_000)
    delay = _delay_seconds(F.col(arrival_col), F.col(event_col))
    late = stream.where(delay > limit).select(
        "*", (delay / F.lit(1_000_000)).cast("double").alias("delay_seconds")
    )
    on_time = (
        stream.where(delay <= limit)
        .withWatermark(event_col, f"{late_after_days} days")
        .dropDuplicates([id_col, event_col])
    )
    counts = on_time.groupBy(F.col(group_col), F.window(F.col(event_col), "1 day").alias("_day")).agg(
        F.count(F.lit(1)).alias("n_responses")
    ).select(group_col, utc_date(F.col("_day.start")).alias("day"), "n_responses")
    return [
        start(late, "late_responses", f"{checkpoint_dir}/late", "append", BatchTable(late_dir), trigger),
        start(counts, "tract_day_counts", f"{checkpoint_dir}/counts", "update", BatchTable(sink_dir), trigger),
    ]


def tract_day_counts_result(spark: SparkSession, sink_dir: str, group_col: str = "tract_id") -> DataFrame:
    return latest_per_key(BatchTable(sink_dir).read(spark), [group_col, "day"], ["n_responses"])
