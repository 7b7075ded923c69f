"""A per-job view of one landed data folder: validated records and entity tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedforge.session import read_table
from feedforge.sources import entities as E
from feedforge.sources.exports import ExportRecords, export_records


class Catalog:
    """Lazily built records and entity tables of the exports in ``data_dir``.

    Every entity table reads the raw lines with just the fields that a job selects. What they share,
    the validation of an export, is computed once per job. With ``keep_payload`` the fields of all
    records are too, which pays for jobs that read many entity tables, or the same ones repeatedly.
    """

    def __init__(self, spark: SparkSession, data_dir: str, keep_payload: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.keep_payload = keep_payload
        self._records: dict[str, ExportRecords] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def records(self, export: str) -> ExportRecords:
        if export not in self._records:
            self._records[export] = export_records(self.spark, self.data_dir, export, keep_payload=self.keep_payload)
        return self._records[export]

    def validate(self, exports: list[str]) -> None:
        """Validate these exports side by side, so that cores which one leaves idle work on another."""
        validate = inheritable_thread_target(self.spark)(ExportRecords.validate)
        with ThreadPoolExecutor(len(exports)) as pool:
            list(pool.map(validate, [self.records(name) for name in exports]))

    @cached_property
    def products(self) -> DataFrame:
        return E.products(self.records("product_export"))

    @cached_property
    def variants(self) -> DataFrame:
        return E.variants(self.records("product_export"))

    @cached_property
    def media(self) -> DataFrame:
        return E.media(self.records("product_export"))

    @cached_property
    def publications(self) -> DataFrame:
        return E.publications(self.records("product_export"))

    @cached_property
    def prices(self) -> DataFrame:
        return E.presentment_prices(self.records("product_export"))

    @cached_property
    def inventory_items(self) -> DataFrame:
        return E.inventory_items(self.records("inventory_export"))

    @cached_property
    def inventory_levels(self) -> DataFrame:
        return E.inventory_levels(self.records("inventory_export"), self.inventory_items)

    @cached_property
    def metafields(self) -> DataFrame:
        return E.metafields(self.records("metafield_export"))

    @cached_property
    def metafield_owners(self) -> DataFrame:
        return E.metafield_owners(self.records("metafield_export"))

    @cached_property
    def collections(self) -> DataFrame:
        return E.collections(self.records("collection_export"))

    @cached_property
    def collection_metafields(self) -> DataFrame:
        return E.collection_metafields(self.records("collection_export"))

    @cached_property
    def memberships(self) -> DataFrame:
        return E.memberships(self.records("collection_export"))

    @cached_property
    def translations(self) -> DataFrame:
        return E.translations(self.records("translation_export"))

    @cached_property
    def translated_products(self) -> DataFrame:
        return E.translated_products(self.records("translation_export"))
