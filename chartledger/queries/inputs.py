"""Shared inputs for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from chartledger.functions.dates import RunCalendar
from chartledger.model import ARTISTS, CHART_METHOD, Feed
from chartledger.operators.extraction import extract_daily_charts
from chartledger.operators.snapshots import clean_snapshots, get_tag_memberships
from chartledger.runtime.scratch import new_scratch_path
from chartledger.sources.dataset import Dataset
from chartledger.sources.responses import parse_methods
from chartledger.sources.warehouse import Warehouse


class Inputs(Dataset):
    def snapshots(self, feed: Feed) -> DataFrame:
        return clean_snapshots(feed, self.staging(feed))

    def memberships(self) -> DataFrame:
        return get_tag_memberships(self.staging(ARTISTS))

    def parsed(self, *methods: str) -> DataFrame:
        return parse_methods(self.responses(), *methods)

    def charts(self) -> DataFrame:
        return extract_daily_charts(self.parsed(CHART_METHOD))

    def response_days(self) -> tuple[date, ...]:
        return RunCalendar.of(self.responses()).days

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))

    def stored_warehouse(self) -> Warehouse:
        """Create a warehouse seeded with the prior dimensions from the input directory."""
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), self.all_dimensions()
        )
