"""Sessionize each outlet's visits into survey rounds, handling arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.functions.nulls import not_null
from wagebasket.operators.intervals import with_sessions
from wagebasket.operators.skew import transform_per_key
from wagebasket.storage.batch_table import BatchTable
from wagebasket.storage.scratch import create_scratch_folder, stage
from wagebasket.streaming.first_deliveries import first_deliveries
from wagebasket.streaming.job import StreamJob

MAX_GAP_DAYS = 35

ROUND_KEYS = ("outlet_id", "first_date", "last_date")
_ROUND_SCHEMA = "outlet_id bigint, first_date date, last_date date"
_PARTIAL_ROUNDS_SCHEMA = f"{_ROUND_SCHEMA}, visit date, visits array<date>, category_code bigint, observations bigint"
_ROUNDS_SCHEMA = (
    f"{_ROUND_SCHEMA}, visits bigint, observations bigint, food_categories bigint"
)


class SurveyRounds(StreamJob):
    """Group each outlet's visits into rounds: sessions with gaps of at most ``max_gap_days``.

    An observation can arrive years late and still bridge two rounds, so no watermark can finalize
    one. Session state is stored in a table instead, partitioned by the year each round ends. A
    batch reads and rewrites only the partitions from the first year its earliest visit can affect.

    Distinct counts are not additive when rounds merge, so each round is stored as partial
    aggregates: one row per category, plus rows with the observation count for a single ``visit`` or
    an array of ``visits``. Merging leaves one array per round, with at most one entry per day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap_days: int = MAX_GAP_DAYS
    ):
        super().__init__(spark, folder)
        self._max_gap_days = max_gap_days
        self._pieces = BatchTable(
            spark, f"{folder}/pieces", _PARTIAL_ROUNDS_SCHEMA, F.year("last_date")
        )
        self._rounds = BatchTable(
            spark, f"{folder}/rounds", _ROUNDS_SCHEMA, F.year("last_date")
        )

    def prepare(self, price_obs: DataFrame) -> DataFrame:
        return price_obs.filter(not_null("outlet_id", "date_from")).drop(
            "value", "region_code"
        )

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        def update_rounds(years: list[int]) -> None:
            self._rounds.replace(_aggregate_rounds(self._pieces.read(years)), years)

        with first_deliveries(batch, batch_id, f"{self.folder}/seen") as deduplicated:
            min_affected_year = deduplicated.agg(
                F.year(F.date_sub(F.min("date_from"), self._max_gap_days))
            ).first()[0]
            if min_affected_year is not None and not self._pieces.has(str(batch_id)):
                years = [
                    year for year in self._pieces.parts() if year >= min_affected_year
                ]
                observations = deduplicated.select(
                    "outlet_id", "date_from", "category_code"
                )
                with create_scratch_folder(self.spark, "batch") as folder:
                    new_partial_rounds = transform_per_key(
                        observations,
                        ["outlet_id"],
                        self._own_rounds,
                        _to_partial_rounds,
                    )
                    combined = self._pieces.read(years).unionByName(
                        stage(new_partial_rounds, f"{folder}/pieces"),
                        allowMissingColumns=True,
                    )
                    self._pieces.replace(self._merged(combined), years, str(batch_id))
        self._pieces.follow("rounds", update_rounds)

    def result(self) -> DataFrame:
        return self._rounds.read()

    def _own_rounds(self, observations: DataFrame) -> DataFrame:
        """Pre-aggregate a single batch into partial rounds, yielding far fewer rows than visits."""
        interval_columns = "date_from", "date_from"
        sessions = with_sessions(
            observations, ["outlet_id"], *interval_columns, self._max_gap_days
        )
        rounds = sessions.groupBy(
            "outlet_id", F.col("session_first").alias("first_date")
        ).agg(
            F.max("date_from").alias("last_date"),
            F.collect_set("date_from").alias("visits"),
            F.count("*").alias("observations"),
            F.collect_set("category_code").alias("foods"),
        )
        categories_with_null = F.concat("foods", F.array(F.lit(None).cast("long")))
        is_visits_row = F.col("category_code").isNull()
        return rounds.withColumn(
            "category_code", F.explode(categories_with_null)
        ).select(
            *ROUND_KEYS,
            "category_code",
            *(
                F.when(is_visits_row, F.col(name)).alias(name)
                for name in ("visits", "observations")
            ),
        )

    def _merged(self, partial_rounds: DataFrame) -> DataFrame:
        """Merge rounds within the session gap and regroup their partial aggregates.

        Intervals have daily granularity, which bounds their number per outlet.
        """
        intervals = (
            partial_rounds.filter(not_null("observations"))
            .select(*ROUND_KEYS)
            .distinct()
        )
        sessions = with_sessions(
            intervals, ["outlet_id"], *ROUND_KEYS[1:], self._max_gap_days
        )
        visits = F.array_union(
            F.flatten(F.collect_list("visits")), F.collect_list("visit")
        )
        return (
            partial_rounds.join(sessions, list(ROUND_KEYS))
            .groupBy("outlet_id", "session_first", "session_last", "category_code")
            .agg(F.lit(None).cast("date"), visits, F.sum("observations"))
            .toDF(*ROUND_KEYS, "category_code", "visit", "visits", "observations")
        )


def _to_partial_rounds(observations: DataFrame) -> DataFrame:
    """Convert each visit to a one-day round without shuffling an outlet's rows to a single task."""
    round_key_exprs = "outlet_id", "date_from AS first_date", "date_from AS last_date"
    visits = observations.groupBy("outlet_id", "date_from").agg(
        F.count("*").alias("observations")
    )
    categories = observations.filter(not_null("category_code")).selectExpr(
        *round_key_exprs, "category_code"
    )
    return visits.selectExpr(
        *round_key_exprs, "array(date_from) AS visits", "observations"
    ).unionByName(categories.distinct(), allowMissingColumns=True)


def _aggregate_rounds(partial_rounds: DataFrame) -> DataFrame:
    return partial_rounds.groupBy(*ROUND_KEYS).agg(
        (F.count("visit") + F.zeroifnull(F.sum(F.array_size("visits")))).alias(
            "visits"
        ),
        F.sum("observations").alias("observations"),
        F.count("category_code").alias("food_categories"),
    )
