"""Keep live-feed tables current while the feed arrives as a stream.

The feed (``play_log`` messages) is read with Structured Streaming. Each
micro-batch, in ``foreachBatch``:

1. finds the matches it touches, each with its day: the scouting date of the match's
   first batch, which stays the same however late or after midnight later messages are;
2. appends its messages as they came to a log partitioned by that day, reads the touched
   matches back (only their days) and merges them into the current log with the batch operator
   ``current_log`` - resends collapse, whether they came in one batch or in several, and a
   correction replaces its record whatever order it arrived in;
3. recomputes each view for those matches with the batch operators and appends
   the result, tagged with the batch id.

A view's current table is, per match, the rows of the latest batch that touched
the match. Late rows are never dropped: a match is simply recomputed when they
arrive. The stream checkpoint records which source files each batch read, so a
stopped job resumes where it stopped and a replayed batch writes the same rows
again, which readers collapse.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylytics.operators.current_log import current_log
from rallylytics.operators.facts import derive_facts
from rallylytics.session import cut_lineage
from rallylytics.streaming.batches import (
    append_batch,
    append_by_day,
    latest_per_key,
    read_batches,
)

# Schema of the live feed messages.
PLAY_LOG_SCHEMA = (
    "record_id bigint, match_id string, line_no int, revision int, code string, point boolean, "
    "set_number int, team_id string, team string, player_number int, player_id string, "
    "player_name string, skill string, skill_type string, evaluation_code string, "
    "attack_code string, set_code string, set_type string, start_zone int, end_zone int, "
    "end_subzone string, skill_subtype string, num_players_numeric int, custom_code string, "
    "home_team_score int, visiting_team_score int, home_setter_position int, "
    "visiting_setter_position int, home_team string, visiting_team string, home_team_id string, "
    "visiting_team_id string, serving_team string, point_won_by string, start_coordinate int, "
    "mid_coordinate int, end_coordinate int, video_time int, home_lineup array<int>, "
    "visiting_lineup array<int>, scouted_at timestamp, received_at timestamp"
)


@dataclass(frozen=True)
class MatchView:
    """A table derived per match from the current log of that match.

    ``build`` maps the current log of some matches to the view's rows (which
    must carry ``match_id``); ``unique`` lists the columns that identify a row.
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    unique: tuple[str, ...]


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The feed as a stream of Parquet files dropped into ``landing_dir``, oldest first."""
    columns = [part.strip().split(" ")[0] for part in PLAY_LOG_SCHEMA.split(", ")]
    return (
        spark.readStream.schema(PLAY_LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .select(*columns)
    )


def with_days(messages: DataFrame, match_days: DataFrame) -> DataFrame:
    """The messages of known matches with their match's day.

    Whole messages are neither sorted nor shuffled for this while the list of matches can be
    broadcast. Resends stay: ``current_log`` collapses them later, from the few columns a view uses.
    """
    return messages.join(match_days, "match_id")


class LiveLogUpserts:
    """``foreachBatch`` handler: store the batch's messages, recompute views for touched matches."""

    def __init__(self, state_dir: str, views: list[MatchView]):
        self.state_dir = state_dir.rstrip("/")
        self.views = views

    @property
    def log_dir(self) -> str:
        return f"{self.state_dir}/log"

    @property
    def touched_dir(self) -> str:
        return f"{self.state_dir}/touched"

    def view_dir(self, view: MatchView) -> str:
        return f"{self.state_dir}/views/{view.name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = cut_lineage(self._match_days(batch, batch_id))
        days = [row["day"] for row in touched.select("day").distinct().collect()]
        if not days:
            return
        append_by_day(with_days(batch, touched), self.log_dir, batch_id)
        log = (
            read_batches(spark, self.log_dir, [f"day={day}" for day in sorted(days)])
            .where(F.col("batch_id") <= batch_id)
            .join(touched.select("match_id"), "match_id", "left_semi")
            .drop("batch_id", "attempt", "day")
        )
        merged = current_log(log)
        for view in self.views:
            append_batch(view.build(merged), self.view_dir(view), batch_id)
        # Last, so that readers see a match's earlier rows until its new ones are complete.
        append_batch(touched, self.touched_dir, batch_id)

    def _match_days(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """``(match_id, day)`` of the batch's matches; only earlier batches count, so a replay finds the same days."""
        first_day = F.coalesce(F.min(F.to_date("scouted_at")), F.lit("1970-01-01").cast("date"))
        matches = messages.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(first_day.alias("day"))
        touched = read_batches(messages.sparkSession, self.touched_dir)
        if touched is None:
            return matches
        known = touched.where(F.col("batch_id") < batch_id).groupBy("match_id").agg(F.min("day").alias("_known"))
        return matches.join(known, "match_id", "left").select("match_id", F.coalesce("_known", "day").alias("day"))

    def current(self, spark: SparkSession, view: MatchView) -> DataFrame | None:
        rows = read_batches(spark, self.view_dir(view))
        touched = read_batches(spark, self.touched_dir)
        if rows is None or touched is None:
            return None
        return latest_per_key(
            rows, touched.select("match_id", "batch_id"), ["match_id"], list(view.unique)
        )


def run_until_caught_up(source: DataFrame, handler: LiveLogUpserts, checkpoint_dir: str) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    query = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def facts_view(aliases: DataFrame | None) -> MatchView:
    """The live fact table (touches and points with rally context)."""
    return MatchView("live_facts", lambda log: derive_facts(log, aliases, "match_id"), ("match_id", "line_no"))


def _latest_points(log: DataFrame) -> DataFrame:
    point_row = F.struct(
        F.col("line_no").alias("last_line_no"),
        "set_number",
        "home_team_score",
        "visiting_team_score",
        "point_won_by",
    )
    points = log.where(F.col("point")).groupBy("match_id")
    return points.agg(F.max_by(point_row, "line_no").alias("p")).select("match_id", "p.*")


def scoreboard_view() -> MatchView:
    """Per match, its last point record.

    It comes from the current log, so a correction that makes a point of another
    record, or another record of a point, changes the score.
    """
    return MatchView("scoreboard", _latest_points, ("match_id",))


def _attack_windows(max_delay_hours: int, window_minutes: int) -> Callable[[DataFrame], DataFrame]:
    def build(log: DataFrame) -> DataFrame:
        on_time = (F.unix_micros("received_at") - F.unix_micros("scouted_at")) <= max_delay_hours * 3_600_000_000
        attacks = log.where((F.col("skill") == "Attack") & on_time)
        return attacks.groupBy(
            "match_id",
            F.window("scouted_at", f"{window_minutes} minutes").start.alias("window_start"),
            "team",
        ).agg(
            F.count(F.lit(1)).alias("attacks"),
            F.count_if(F.col("evaluation_code") == "#").alias("kills"),
        )

    return build


def team_kpi_view(max_delay_hours: int = 2, window_minutes: int = 15) -> MatchView:
    """Per match, attacks and kills per team in tumbling windows of scouting time.

    Records received more than ``max_delay_hours`` after they were scouted are left out.
    """
    return MatchView(
        "windowed_team_kpis",
        _attack_windows(max_delay_hours, window_minutes),
        ("match_id", "window_start", "team"),
    )


def team_kpis(per_match: DataFrame) -> DataFrame:
    """Sum the per-match window counts into one row per window and team."""
    return per_match.groupBy("window_start", "team").agg(
        F.sum("attacks").cast("bigint").alias("attacks"), F.sum("kills").cast("bigint").alias("kills")
    )
