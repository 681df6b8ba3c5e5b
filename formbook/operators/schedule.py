"""Parse and flatten nested schedule documents into one row per listed game."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from formbook import schemas
from formbook.functions.dates import parse_dates
from formbook.functions.values import evaluate_once, flag
from formbook.operators.dedup import dedup_keep_last
from formbook.operators.filters import filter_by_cutoff, filter_completed
from formbook.operators.joins import lookup
from formbook.schemas import LISTING_KEY, TEXT, build_schema
from formbook.sources.scratch import materialize
from formbook.sources.skipping import scan_matching

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SNAPSHOT_COLUMNS = ["snapshot_id", "league_id", "fetched_at"]


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace each ``body`` with a parse ``status`` and, if that is ``ok``, its ``dates`` array.

    A body that matches the declared schema is parsed once. Only the others are reparsed, to
    distinguish malformed JSON from valid JSON with a type mismatch.
    """
    body = F.col("body")
    typed_envelope = F.col("declared")
    matches_schema = _is_single_json_value(
        typed_envelope, typed_envelope["values"]["seal"], body
    )
    string_envelope = _parse_with_sentinels(body, TEXT)
    is_json = matches_schema | _is_single_json_value(
        string_envelope, string_envelope["values"], body
    )
    document_schema = build_schema(schemas.SCHEDULE_DOCUMENT, seal=TEXT)
    dates = F.when(
        matches_schema, typed_envelope["values"][1]["leagueSchedule"]["gameDates"]
    ).when(F.col("is_json"), _parse_by_element(body))
    status = (
        F.when(body.isNull() | (body == ""), "no_body")
        .when(~F.col("is_json"), "not_json")
        .when(F.col("dates").isNull(), "no_schedule")
        .otherwise("ok")
    )
    return (
        snapshots.withColumn(
            "declared", evaluate_once(_parse_with_sentinels(body, document_schema))
        )
        .withColumn("is_json", is_json)
        .withColumn("dates", evaluate_once(dates))
        .withColumn("status", status)
        .drop("body", "declared", "is_json")
    )


def _parse_with_sentinels(body: Column, value_type: DataType) -> Column:
    """Parse a body between two sentinels in an array, because Spark ignores content after a JSON value.

    The sentinel is the body's own hash, so a body that closes the array early cannot forge it.
    """
    envelope_schema = build_schema(values=ArrayType(value_type), broken=TEXT)
    sentinel = F.concat(F.lit('{"seal":"'), _sentinel(body), F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(
        wrapped,
        envelope_schema,
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "broken"},
    )


def _sentinel(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def _is_single_json_value(envelope: Column, sentinels: Column, body: Column) -> Column:
    has_start, has_end = (
        F.get(sentinels, index).contains(_sentinel(body)) for index in (0, 2)
    )
    return (
        envelope["broken"].isNull()
        & (F.array_size(sentinels) == 3)
        & has_start
        & has_end
    ).eqNullSafe(True)


def _parse_by_element(body: Column) -> Column:
    """Parse array elements individually so that a non-object element does not null the whole array."""
    string_array = ArrayType(TEXT)

    def parse_json(text: Column, schema: StructType) -> Column:
        return F.from_json(text, schema, _STRICT_JSON)

    def extract_objects(
        text: Column, get_elements: Callable[[Column], Column]
    ) -> Column:
        # When parsed as text, a string containing JSON is indistinguishable from an object. After
        # escape sequences are stripped, only a real object still contains quotes.
        stripped_elements = get_elements(F.regexp_replace(text, r"\\.", ""))
        return F.zip_with(
            get_elements(text),
            stripped_elements,
            lambda raw, stripped: F.when(stripped.contains('"'), raw),
        )

    def extract_game_dates(text: Column) -> Column:
        return parse_json(
            text, build_schema(leagueSchedule=build_schema(gameDates=string_array))
        )["leagueSchedule"]["gameDates"]

    def parse_game_day(day: Column) -> Column:
        raw_games = extract_objects(
            day,
            lambda text: parse_json(text, build_schema(games=string_array))["games"],
        )
        games = F.transform(
            raw_games, lambda game: parse_json(game, schemas.SCHEDULE_GAME)
        )
        game_date = parse_json(day, build_schema(gameDate=TEXT))["gameDate"]
        return F.struct(game_date.alias("gameDate"), games.alias("games"))

    return F.transform(extract_objects(body, extract_game_dates), parse_game_day)


def flatten_results(parsed: DataFrame) -> DataFrame:
    """Flatten parsed snapshots into one row per listed game, with the games master columns.

    ``date_pos`` and ``game_pos`` preserve the order within a document. Unparseable dates are
    dropped along with their games; any other missing field is null.
    """
    game = F.col("game")
    home, away = game["homeTeam"], game["awayTeam"]
    return (
        parsed.select(
            *_SNAPSHOT_COLUMNS, F.posexplode("dates").alias("date_pos", "day")
        )
        .withColumn("game_time", evaluate_once(parse_dates(F.col("day.gameDate"))))
        .filter(F.col("game_time").isNotNull())
        .select("*", F.posexplode("day.games").alias("game_pos", "game"))
        .select(
            *LISTING_KEY,
            "league_id",
            "game_time",
            game["gameId"].alias("game_id"),
            F.col("game_time").cast("date").alias("game_date"),
            home["teamId"].alias("team_id_home"),
            home["teamName"].alias("team_name_home"),
            away["teamId"].alias("team_id_away"),
            away["teamName"].alias("team_name_away"),
            home["score"].alias("pts_home"),
            away["score"].alias("pts_away"),
            "fetched_at",
        )
    )


def flatten_schedule(parsed: DataFrame) -> DataFrame:
    """Flatten parsed snapshots into one row per listed game with its date, ``home`` and ``visitor``."""
    return flatten_results(parsed).select(
        *LISTING_KEY,
        "league_id",
        "game_id",
        "game_date",
        F.col("team_name_home").alias("home"),
        F.col("team_name_away").alias("visitor"),
        "fetched_at",
    )


def get_upcoming_listings(parsed: DataFrame, as_of: date | Column) -> DataFrame:
    """Return the games scheduled on or after ``as_of``, regardless of their scores."""
    return filter_by_cutoff(flatten_schedule(parsed), as_of, "upcoming").drop(
        "fetched_at"
    )


def get_completed_games(listings: DataFrame) -> DataFrame:
    """Return the listings that have a game id and both scores, and had started by their fetch time."""
    started_games = filter_by_cutoff(
        listings, F.col("fetched_at"), "past", column="game_time"
    )
    return filter_completed(started_games).filter(F.col("game_id").isNotNull())


def get_latest_usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse and return each league's latest snapshot that lists at least one game.

    Parsing dominates the cost and the latest snapshot is almost always usable, so older snapshots
    are read only for the leagues where it is not.
    """
    latest_ids = snapshots.groupBy("league_id").agg(
        F.max("snapshot_id").alias("snapshot_id")
    )
    latest_ids = materialize(latest_ids, "latest-fetches")
    latest_snapshots = scan_matching(snapshots, latest_ids)
    usable_latest = materialize(
        _parse_usable_snapshots(latest_snapshots), "latest-snapshots"
    )
    missing_leagues = latest_ids.join(usable_latest, "league_id", "left_anti").select(
        "league_id"
    )
    fallback_snapshots = _parse_usable_snapshots(
        scan_matching(snapshots, missing_leagues)
    )
    return usable_latest.unionByName(
        dedup_keep_last(fallback_snapshots, ["league_id"], ["snapshot_id"])
    )


def _parse_usable_snapshots(snapshots: DataFrame) -> DataFrame:
    def is_valid_game_day(day: Column) -> Column:
        return (F.array_size(day["games"]) > 0) & parse_dates(
            day["gameDate"]
        ).isNotNull()

    # Snapshots are clustered by fetch time or league, so repartition the selected ones to avoid skew.
    repartitioned = snapshots.repartition(
        snapshots.sparkSession.sparkContext.defaultParallelism, "snapshot_id"
    )
    return (
        parse_snapshots(repartitioned)
        .select(*_SNAPSHOT_COLUMNS, "dates")
        .filter(F.exists("dates", is_valid_game_day))
    )


def build_ingestion_report(snapshots: DataFrame) -> DataFrame:
    """Report each snapshot's parse status, counts and whether it duplicates an earlier one in its league.

    Bodies are compared by SHA-256 digest to avoid shuffling the documents.
    """
    game_time = F.col("game_time")
    games = F.col("day.games")
    scored_games = F.filter(
        games,
        lambda g: g["homeTeam"]["score"].isNotNull()
        & g["awayTeam"]["score"].isNotNull(),
    )

    def count_games(game_array: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.array_size(game_array))), F.lit(0))

    snapshot_stats = (
        parse_snapshots(snapshots.withColumn("digest", F.sha2("body", 256)))
        .select("*", F.posexplode_outer("dates").alias("date_pos", "day"))
        .withColumn("game_time", parse_dates(F.col("day.gameDate")))
        .groupBy("snapshot_id", "league_id", "status", "digest")
        .agg(
            F.count("date_pos").alias("dates"),
            (F.count("date_pos") - F.count(game_time)).alias("bad_dates"),
            count_games(games, game_time.isNotNull()).alias("listings"),
            count_games(scored_games, game_time < F.col("fetched_at")).alias("results"),
        )
    )
    snapshot_stats = materialize(snapshot_stats, "snapshot-contents")
    content_key = ["league_id", "digest"]
    first_seen = snapshot_stats.groupBy(*content_key).agg(
        F.min("snapshot_id").alias("first_id")
    )
    return lookup(snapshot_stats, first_seen, content_key, "left").select(
        *snapshot_stats.drop("digest").columns,
        flag(F.col("first_id") < F.col("snapshot_id")).alias("is_repeat"),
    )
