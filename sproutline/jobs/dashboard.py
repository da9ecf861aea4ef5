"""Read and publish the dashboard's daily, weekly and monthly database tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sproutline.functions.periods import DAY, MONTH, WEEK, Grain
from sproutline.operators.growth import roll_up, with_growth
from sproutline.operators.serving import with_legacy_columns
from sproutline.operators.stored import max_count_per_period
from sproutline.site import SERIES_NAMES
from sproutline.sources import schemas
from sproutline.sources.database import Database

PREFIX_CONFIG_KEY = "spark.sproutline.dashboard.prefix"
DEFAULT_TABLE_PREFIX = "creations_"


@dataclass(frozen=True)
class Dashboard:
    """Serving tables (``<prefix>daily`` etc.) that use the dashboard's legacy column names."""

    database: Database
    prefix: str = DEFAULT_TABLE_PREFIX

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Dashboard | None":
        """Create a dashboard from the Spark config, or return None if no database is configured."""
        database = Database.from_settings(spark)
        return database and cls(
            database, spark.conf.get(PREFIX_CONFIG_KEY, DEFAULT_TABLE_PREFIX)
        )

    def read(self, grain: Grain) -> DataFrame:
        """Read a table as ``period, n, growth_rate`` without deduplicating periods."""
        return schemas.from_legacy_columns(
            self.database.read(self._table(grain)), grain.name
        )

    def replace(self, series: DataFrame, grain: Grain) -> None:
        """Replace a table's rows in one transaction."""
        self.database.replace(with_legacy_columns(series, grain), self._table(grain))

    def publish(self, daily: DataFrame) -> None:
        """Overwrite all tables from ``daily``. The daily table is last, as jobs resume from it."""
        for grain in (MONTH, WEEK, DAY):
            self.replace(
                with_growth(roll_up(max_count_per_period(daily), grain), grain), grain
            )

    def _table(self, grain: Grain) -> str:
        return self.prefix + SERIES_NAMES[grain.name]
