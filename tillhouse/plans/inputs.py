"""Input DataFrames shared by the jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import repartition_small_scan
from tillhouse.reports import products, saved_filters
from tillhouse.sources import landing
from tillhouse.sources.tables import (
    LINE_ITEMS,
    RECORD_TABLES,
    SALES,
    read_lookup,
    read_table,
)
from tillhouse.storage.scratch import materialize, create_scratch_folder
from tillhouse.warehouse import cleaning


class Exports:
    """The raw tables in a data directory and the cleaned DataFrames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_table(self._spark, self._data_dir, name)

    def records(self, source: str) -> DataFrame:
        """Read all exported records of a source, for row-level processing."""
        return repartition_small_scan(self.table(RECORD_TABLES[source]), "row_no")

    @cached_property
    def loadable(self) -> tuple[DataFrame, DataFrame]:
        """Sale and line-item records for a warehouse load, which validates each row before comparing records."""
        return self.records(SALES), self.records(LINE_ITEMS)

    @cached_property
    def raw_sales(self) -> DataFrame:
        """All exported sale records, for operations that compare versions of a ticket."""
        return cleaning.repartition_by_id(self.table("sale_exports"), SALES)

    @cached_property
    def raw_lines(self) -> DataFrame:
        """All exported line-item records, for operations that compare versions of a line item."""
        return cleaning.repartition_by_id(self.table("line_item_exports"), LINE_ITEMS)

    @cached_property
    def zones(self) -> DataFrame:
        """The time zone of each listed store."""
        return read_lookup(self._spark, self._data_dir, "store_zones")

    @cached_property
    def accepted_sales(self) -> DataFrame:
        """Sale records with an ID and a parseable timestamp. Other columns are still raw."""
        return cleaning.accepted_sales(self.records(SALES))

    @cached_property
    def accepted_lines(self) -> DataFrame:
        """Line-item records with an ID. Other columns are still raw."""
        return cleaning.accepted_lines(self.records(LINE_ITEMS))

    @cached_property
    def sale_records(self) -> DataFrame:
        """All accepted sale records after cleaning, including superseded versions and duplicates."""
        return cleaning.clean_sale_values(cleaning.accepted_sales(self.raw_sales))

    @cached_property
    def local_records(self) -> DataFrame:
        """:attr:`sale_records` in store-local time."""
        return cleaning.with_store_local_time(self.sale_records, self.zones)

    @cached_property
    def sales(self) -> DataFrame:
        """One cleaned row per ticket."""
        return cleaning.get_current_sales(self.raw_sales)

    @cached_property
    def local_sales(self) -> DataFrame:
        """One cleaned row per ticket, in store-local time."""
        return cleaning.with_store_local_time(self.sales, self.zones)

    @cached_property
    def trial_sales(self) -> DataFrame:
        """One cleaned row per ticket from the promotion trial exports, in store-local time."""
        raw = cleaning.repartition_by_id(self.table("trial_sale_exports"), SALES)
        return cleaning.with_store_local_time(
            cleaning.get_current_sales(raw), self.zones
        )

    @cached_property
    def lines(self) -> DataFrame:
        """One cleaned row per line item."""
        return cleaning.get_current_lines(self.raw_lines)

    @cached_property
    def sold_lines(self) -> DataFrame:
        """Line items whose ticket exists and was not voided."""
        return products.sold_lines(self.lines, self.sales)

    @cached_property
    def products(self) -> DataFrame:
        """Each product's latest name and category."""
        return cleaning.get_current_products(
            repartition_small_scan(self.table("line_item_exports"), "product_name")
        )

    @cached_property
    def catalogue(self) -> DataFrame:
        """Products, materialized so Spark knows their size and can broadcast them if small, avoiding a line-item shuffle."""
        return materialize(self.products)

    @cached_property
    def items(self) -> DataFrame:
        """Line items with their product's latest name and category."""
        return products.with_labels(self.lines, self.catalogue)

    @cached_property
    def filters(self) -> DataFrame:
        """The saved filters. Category conditions are ignored until at least one line item exists."""
        return saved_filters.get_effective_filters(
            read_lookup(self._spark, self._data_dir, "saved_filters"), self.catalogue
        )

    def land_uploads(self) -> str:
        """Write the uploaded files to a new landing directory and return its path."""
        landing_dir = create_scratch_folder(self._spark)
        landing.land_uploads(self.table("uploaded_files"), landing_dir)
        return landing_dir

    def land_pulls(self) -> str:
        """Write the vendor responses to a new landing directory and return its path."""
        landing_dir = create_scratch_folder(self._spark)
        landing.land_pulls(self.table("store_pulls"), landing_dir)
        return landing_dir
