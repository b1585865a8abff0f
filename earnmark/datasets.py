"""Partner dataset definitions and their table schemas."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Dataset:
    """A partner dataset. ``columns`` also defines the field order of its CSV files."""

    name: str
    columns: tuple[str, ...]
    integers: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """Name of the raw table, which stores the source fields as strings."""
        return f"raw_{self.name}"

    @property
    def clean_table(self) -> str:
        """Name of the table holding a feed's typed, current rows."""
        return f"clean_{self.name}"

    @property
    def rejected_table(self) -> str:
        """Name of the table holding a feed's current rows that failed type conversion."""
        return f"rejected_{self.name}"

    @property
    def monthly_table(self) -> str:
        """Name of the table holding an earnings feed's amounts by month and operator."""
        return f"monthly_{self.name}"

    @property
    def events_table(self) -> str:
        """Name of an event feed's input table for the daily models, which need only its sums."""
        return f"events_{self.name}"

    @property
    def schema(self) -> str:
        """DDL schema of the raw table: every field as a string, then the load's ``file_id``."""
        return ", ".join(
            [*(f"{column} string" for column in self.columns), "file_id bigint"]
        )


# Dataset and column names as they appear in the source files.
NETWORK = Dataset(
    "routy",
    (
        "date",
        "marketing_source",
        "operator",
        "country",
        "countrycode",
        "raw_earnings",
        "visits",
        "signups",
    ),
    integers=("raw_earnings", "visits", "signups"),
)
MANUAL = Dataset(
    "manual",
    ("date", "marketing_source", "operator", "raw_earnings", "visits", "signups"),
    integers=("raw_earnings", "visits", "signups"),
)
SCRAPERS = Dataset(
    "scrapers",
    ("date", "marketing_source", "operator", "country", "total_earnings", "visits"),
    integers=("total_earnings", "visits"),
)
CLICKS = Dataset("voluum", ("date", "voluum_brand", "clicks"), integers=("clicks",))
OPERATOR_MAPPING = Dataset("central_mapping", ("variants", "std_operator", "country"))
DEALS = Dataset("deals", ("marketing_source", "deal", "comments"))
BRAND_MAPPING = Dataset("voluum_mapper", ("voluum_brand", "marketing_source"))

FEEDS = (NETWORK, MANUAL, SCRAPERS, CLICKS)
EVENT_FEEDS = (NETWORK, MANUAL)
EARNINGS_FEEDS = (*EVENT_FEEDS, SCRAPERS)
SNAPSHOTS = (OPERATOR_MAPPING, DEALS, BRAND_MAPPING)
DATASETS = FEEDS + SNAPSHOTS

LOAD_LOG = "file_load_log"
LANDING_ARCHIVE = "landing_files"
SQL_DEALS = "sql_deals"

SCHEMAS = {
    LOAD_LOG: "id bigint, dataset string, file_name string, loaded_at timestamp_ntz",
    LANDING_ARCHIVE: "path string, modified_at timestamp_ntz, content string",
    SQL_DEALS: "deal_id bigint, marketing_source string, deal string, comments string",
    **{dataset.table: dataset.schema for dataset in DATASETS},
}
