"""Per-deployment settings: column and file names, formats, lookback windows, the campaign cutoff and the solver."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import datetime
from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from basketlift.errors import InputError
from basketlift.functions.time_layouts import TimeLayout

# Default bucketing for stored tables: one bucket per CLIENTS_PER_BUCKET clients, and at least MIN_CLIENT_BUCKETS.
CLIENTS_PER_BUCKET, MIN_CLIENT_BUCKETS = 50_000, 8

# Policies for a CSV file whose dates parse equally well as day-first and month-first.
REFUSE, MONTH_FIRST = "refuse", "month_first"


@dataclass(frozen=True)
class ColumnNames:
    """Mapping from each column role to its name in the source tables.

    The defaults are the standard names, which all operators use. Columns are renamed to the standard names
    on read and back to their source names on write.
    """

    client_id: str = "client_id"
    product_id: str = "product_id"
    transaction_id: str = "transaction_id"
    transaction_datetime: str = "transaction_datetime"
    purchase_sum: str = "purchase_sum"
    product_quantity: str = "product_quantity"
    store_id: str = "store_id"
    treatment: str = "treatment_flg"
    target: str = "target"
    first_issue_date: str = "first_issue_date"
    first_redeem_date: str = "first_redeem_date"
    age: str = "age"
    gender: str = "gender"

    def own_name(self, standard_name: str) -> str:
        """Return the source name for a standard column. Unmapped names are returned unchanged."""
        return self._own_names().get(standard_name, standard_name)

    def own_schema(self, schema: StructType) -> StructType:
        """Return a declared schema with its fields renamed to the source names."""
        return StructType(
            [StructField(self.own_name(field.name), field.dataType) for field in schema]
        )

    def to_own(self, df: DataFrame) -> DataFrame:
        """Rename standard columns to their source names."""
        return df.toDF(*map(self.own_name, df.columns))

    def to_standard(self, df: DataFrame) -> DataFrame:
        """Rename source columns to their standard names. This is the inverse of `to_own`."""
        standard_names = {
            source: standard for standard, source in self._own_names().items()
        }
        return df.toDF(*(standard_names.get(name, name) for name in df.columns))

    def _own_names(self) -> dict[str, str]:
        return {field.default: getattr(self, field.name) for field in fields(self)}


@dataclass(frozen=True)
class FileNames:
    """Path of each raw table, absolute or relative to the input directory. `.parquet` or `.csv` may be omitted."""

    clients: str = "loyalty_clients"
    products: str = "products"
    purchases: str = "purchases"
    uplift_train: str = "uplift_train"
    uplift_test: str = "uplift_test"
    late_purchases: str = "late_purchases"
    scored_clients: str = "scored_clients"


@dataclass(frozen=True)
class Settings:
    """The settings shared by all jobs.

    Attributes:
        windows: Lookback windows in days; each adds a spend, a receipt and a product feature.
        cutoff: Campaign start as wall-clock time. If unset, it is inferred from the most recently issued card.
        multiline_csv: Whether quoted CSV values may contain line breaks. Such files are not splittable.
        time_layouts: Timestamp formats for CSV input, in the order they are tried. If empty, the formats of the raw
            tables are inferred per file and column.
        ambiguous_dates: Whether to 'refuse' a file whose inferred day/month order is ambiguous, or to parse it
            'month_first'.
        time_zone: Time zone used to convert instants in Parquet tables to local time.
        solver: Solver used to fit response models, 'newton' or 'lbfgs'; see `models.logistic`.
        keep_versions: Number of versions to retain for incrementally updated tables.
        client_buckets: Number of buckets for new state and client tables. If unset, one per 50,000 clients.
        wide_categories: High-cardinality categorical columns in the feature store, such as a postcode. The
            training job stores their weights in a table; see `models.wide`.
    """

    columns: ColumnNames = ColumnNames()
    files: FileNames = FileNames()
    windows: tuple[int, ...] = (7, 30, 90)
    cutoff: datetime | None = None
    multiline_csv: bool = False
    time_layouts: tuple[TimeLayout, ...] = ()
    time_zone: str = "UTC"
    solver: str = "newton"
    keep_versions: int = 16
    ambiguous_dates: str = REFUSE
    client_buckets: int | None = None
    wide_categories: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        all_non_negative_ints = all(
            isinstance(days, int) and days >= 0 for days in self.windows
        )
        if not all_non_negative_ints or len(set(self.windows)) < len(self.windows):
            raise InputError(
                f"windows must be distinct whole numbers of days, not {self.windows}"
            )
        if self.cutoff is not None and self.cutoff.tzinfo is not None:
            raise InputError(
                "the cutoff is a wall-clock time and must not have a time zone"
            )
        if self.time_zone != "UTC" and self.time_zone not in available_timezones():
            raise InputError(
                f"there is no time zone {self.time_zone!r}; name one like 'Europe/Paris'"
            )
        if self.keep_versions < 1:
            raise InputError("at least the newest version of a table must be kept")
        if self.ambiguous_dates not in (REFUSE, MONTH_FIRST):
            raise InputError(
                f"ambiguous_dates must be {REFUSE!r} or {MONTH_FIRST!r}, not {self.ambiguous_dates!r}"
            )
        if self.client_buckets is not None and self.client_buckets < 1:
            raise InputError("there must be at least one bucket of clients")

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from TOML. Keys match the attribute names, and omitted keys keep their defaults."""
        try:
            config = tomllib.loads(text)
            config["columns"] = ColumnNames(**config.get("columns", {}))
            config["files"] = FileNames(**config.get("files", {}))
            config["windows"] = tuple(config.get("windows", cls.windows))
            config["wide_categories"] = tuple(config.get("wide_categories", ()))
            config["time_layouts"] = tuple(
                TimeLayout(*pair)
                for pair in dict(config.get("time_layouts", {})).items()
            )
            if "cutoff" in config:
                config["cutoff"] = datetime.fromisoformat(str(config["cutoff"]))
            return cls(**config)
        except (TypeError, ValueError) as error:
            raise InputError(f"invalid settings: {error}") from error


DEFAULT_SETTINGS = Settings()
