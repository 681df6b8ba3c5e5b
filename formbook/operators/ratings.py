"""Season ratings adjusted for opponent strength.

Games are aggregated per team and opponent, then split once into evenly sized partitions. Each iteration
sends every partition the ratings it needs and aggregates, so the totals are never reshuffled and neither a
season nor a skewed team has to fit in one task. Converged seasons are excluded from later iterations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.dates import season_label
from formbook.operators.fixed_point import solve_fixed_point
from formbook.sources.scratch import materialize, materialize_bucketed

TEAM_KEY = ["season", "team_id"]
PARTITION_KEY = ["season", "part"]
MEETINGS_PER_PARTITION = 25_000
MEETINGS_PER_TASK = 1_000_000


class PartitionedMeetings:
    """Meetings range-partitioned by team and bucketed so that joining ratings does not shuffle them.

    Each partition receives one array of ratings: opponents first, then its own teams. Each meeting stores
    its two array indices, so a rating is sent once per partition regardless of how many rows use it.
    """

    def __init__(self, meetings: DataFrame):
        row_count = meetings.count()
        parallelism = meetings.sparkSession.sparkContext.defaultParallelism
        num_partitions = row_count // MEETINGS_PER_PARTITION + 1
        self.buckets = min(
            num_partitions + 1,
            parallelism * (row_count // (parallelism * MEETINGS_PER_TASK) + 1),
        )
        range_key = [*TEAM_KEY, "opponent_id"]
        partitioned = meetings.dropna(subset=range_key).repartitionByRange(
            num_partitions, *range_key
        )
        window = Window.partitionBy(*PARTITION_KEY)
        team_index = F.max("other_slot").over(window) + F.dense_rank().over(
            window.orderBy("team_id")
        )
        indexed = (
            partitioned.withColumn("part", F.spark_partition_id())
            .repartition(self.buckets, *PARTITION_KEY)
            .withColumn(
                "other_slot", F.dense_rank().over(window.orderBy("opponent_id")) - 1
            )
            .withColumn("own_slot", team_index)
        )
        self._rows = materialize_bucketed(
            indexed, PARTITION_KEY, "meetings", self.buckets
        )
        team_routes = self._rows.selectExpr(
            *PARTITION_KEY, "team_id", "own_slot AS slot", "true AS is_own"
        )
        routes = team_routes.union(
            self._rows.selectExpr(*PARTITION_KEY, "opponent_id", "other_slot", "false")
        ).distinct()
        routes_by_team = routes.repartition(self.buckets, *TEAM_KEY)
        self._routes = materialize_bucketed(
            routes_by_team, TEAM_KEY, "routes", self.buckets
        )

    def with_opponents(self, ratings: DataFrame) -> DataFrame:
        """Return the meetings with the opponent's rating ``value`` as ``other``."""
        return self._with(ratings, self._routes.filter(~F.col("is_own")), ["other"])

    def with_both(self, ratings: DataFrame) -> DataFrame:
        """Return the meetings with the opponent's rating as ``other`` and the team's as ``own``."""
        return self._with(ratings, self._routes, ["other", "own"])

    def _with(
        self, ratings: DataFrame, routes: DataFrame, column_names: list[str]
    ) -> DataFrame:
        ordered_ratings = F.sort_array(F.collect_list(F.struct("slot", "value")))[
            "value"
        ]
        rating_arrays = (
            routes.join(ratings.hint("shuffle_hash"), TEAM_KEY)
            .repartition(self.buckets, *PARTITION_KEY)
            .groupBy(*PARTITION_KEY)
            .agg(ordered_ratings.alias("values"))
        )
        columns = {
            name: F.col("values")[F.col(f"{name}_slot")] for name in column_names
        }
        return (
            self._rows.join(rating_arrays.hint("shuffle_hash"), PARTITION_KEY)
            .withColumns(columns)
            .drop("values")
        )


def fit_adjusted_ratings(
    matchups: DataFrame, penalty: float = 10, max_error: float = 1e-6
) -> DataFrame:
    """Fit each team's ``offence`` and ``defence`` per season using ridge regression on points.

    A team's expected score is its offence plus the opponent's defence, minus the season's mean score.
    ``penalty`` shrinks every rating toward that mean. With defences fixed, the optimal offences have a
    closed form, and vice versa, so the model is solved by alternating least squares.
    """
    scored_games = matchups.dropna(subset=["home_pts", "away_pts"])
    home_pts = F.col("home_pts")
    away_pts = F.col("away_pts")
    meetings = _aggregate_meetings(
        scored_games, scored=(home_pts, away_pts), conceded=(away_pts, home_pts)
    )
    season_means = meetings.groupBy("season").agg(
        (F.sum("scored") / F.sum("games")).alias("mean")
    )
    centred_points = {
        n: F.col(n) - F.col("games") * F.col("mean") for n in ("scored", "conceded")
    }
    centred = meetings.join(
        materialize(season_means, "season-means"), "season"
    ).withColumns(centred_points)
    centred = materialize(centred, "meetings")
    teams = centred.groupBy(*TEAM_KEY).agg(
        F.sum("games").alias("games"), F.max("mean").alias("mean")
    )
    partitioned = PartitionedMeetings(centred)

    def solve_ridge_step(points_column: str, opponent_ratings: DataFrame) -> DataFrame:
        residual_sum = F.sum(F.col(points_column) - F.col("games") * F.col("other"))
        return (
            partitioned.with_opponents(opponent_ratings)
            .groupBy(*TEAM_KEY)
            .agg((residual_sum / (F.sum("games") + penalty)).alias("value"))
        )

    defence = solve_fixed_point(
        _with_tolerance(teams, max_error, anchor_games=penalty),
        lambda defences: solve_ridge_step(
            "conceded", solve_ridge_step("scored", defences)
        ),
        separate_by="season",
        buckets=partitioned.buckets,
    )
    offence = solve_ridge_step("scored", defence)
    return (
        teams.join(offence.withColumnRenamed("value", "offence"), TEAM_KEY)
        .join(defence.withColumnRenamed("value", "defence"), TEAM_KEY)
        .select(
            *TEAM_KEY,
            "games",
            *[(F.col("mean") + F.col(n)).alias(n) for n in ("offence", "defence")],
        )
    )


def fit_bradley_terry(
    matchups: DataFrame, prior_wins: float = 5, max_error: float = 1e-7
) -> DataFrame:
    """Fit Bradley-Terry strengths, where strength a beats strength b with probability a / (a + b).

    Each team gets ``prior_wins`` pseudo-wins and as many pseudo-losses against strength 1, which keeps
    estimates finite for unbeaten and winless teams. Uses the update from Newman (2023) in log space.
    """
    home_win = F.col("home_win")
    meetings = _aggregate_meetings(matchups, wins=(home_win, 1 - home_win))
    teams = meetings.groupBy(*TEAM_KEY).agg(
        *[F.sum(name).alias(name) for name in ("games", "wins")]
    )
    partitioned = PartitionedMeetings(meetings)

    def update_strengths(log_strengths: DataFrame) -> DataFrame:
        strength = F.col("own")
        opponent_strength = F.col("other")
        wins = F.col("wins")
        prior_term = prior_wins / (F.max(strength) + 1)
        numerator = (
            F.sum(wins * opponent_strength / (strength + opponent_strength))
            + prior_term
        )
        denominator = (
            F.sum((F.col("games") - wins) / (strength + opponent_strength)) + prior_term
        )
        return (
            partitioned.with_both(log_strengths.withColumn("value", F.exp("value")))
            .groupBy(*TEAM_KEY)
            .agg(F.log(numerator / denominator).alias("value"))
        )

    nodes = _with_tolerance(teams, max_error, anchor_games=2 * prior_wins)
    solution = solve_fixed_point(
        nodes,
        update_strengths,
        separate_by="season",
        reach=1.0,
        buckets=partitioned.buckets,
    )
    return teams.join(solution, TEAM_KEY).select(
        *teams.columns, F.exp("value").alias("strength")
    )


def _with_tolerance(
    teams: DataFrame, max_error: float, anchor_games: float
) -> DataFrame:
    """Compute the per-iteration tolerance that puts each team's rating within ``max_error`` of its limit.

    Error shared with opponents shrinks only by ``anchor_games / (games + anchor_games)`` per iteration.
    """
    prior_weight = anchor_games / (F.col("games") + anchor_games)
    return materialize(
        teams.select(*TEAM_KEY, (max_error * prior_weight).alias("tolerance")), "teams"
    )


def _aggregate_meetings(
    matchups: DataFrame, **metrics: tuple[Column, Column]
) -> DataFrame:
    """Count ``games`` and sum the (home, away) ``metrics`` per season, team and opponent."""
    team_ids = (F.col("home_team_id"), F.col("away_team_id"))
    columns = {"team_id": team_ids, "opponent_id": team_ids[::-1], **metrics}
    side_structs = [
        F.struct(*[pair[side].alias(n) for n, pair in columns.items()])
        for side in (0, 1)
    ]
    meetings = (
        matchups.filter(F.col("home_game_date").isNotNull())
        .select(
            season_label(F.col("home_game_date")).alias("season"),
            F.inline(F.array(*side_structs)),
        )
        .groupBy(*TEAM_KEY, "opponent_id")
        .agg(
            F.count("*").alias("games"), *[F.sum(name).alias(name) for name in metrics]
        )
    )
    return materialize(meetings, "meetings")
