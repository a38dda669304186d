"""Read the landed input tables from a folder with one Parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spotgrid import schemas
from spotgrid.operators.curves import build_day_curves, build_price_steps
from spotgrid.operators.points import current_prices, usable_points
from spotgrid.operators.rates import RateCalendar
from spotgrid.operators.zones import Catalog
from spotgrid.sources.services import Services


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<table>.parquet`` with the schemas of :mod:`spotgrid.schemas`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[table]).parquet(
            self.path(table)
        )

    def catalog(self) -> Catalog:
        """Return the catalog of standard and extra zones."""
        return Catalog(self.read("zone_groups"), self.read("extra_zones"))

    def recorded_services(self) -> Services:
        """Return services that replay the responses in ``price_replies`` and ``fx_year_replies``."""
        table_names = ("price_replies", "fx_year_replies", "zone_areas")
        return Services.recorded(*map(self.read, table_names))

    def calendar(self) -> RateCalendar:
        """Return the stored exchange rates as a calendar for as-of lookups."""
        return RateCalendar(self.read("fx_rates"))

    def calls_and_rates(self) -> tuple[DataFrame, RateCalendar]:
        """Return the ``price_calls`` table and the rate :meth:`calendar`."""
        return self.read("price_calls"), self.calendar()

    def usable_points(self) -> DataFrame:
        """Return the ``price_points`` rows eligible to be current prices, including duplicates."""
        return usable_points(self.read("price_points"))

    def current_prices(self) -> DataFrame:
        """Return the current price for each zone and quarter-hour in ``price_points``."""
        return current_prices(self.read("price_points"))

    def steps(self) -> DataFrame:
        """Return the current prices with the duration for which each is valid."""
        return build_price_steps(self.usable_points())

    def curves(self) -> DataFrame:
        """Return the current prices as one gap-filled curve per zone-day."""
        return build_day_curves(self.usable_points())
