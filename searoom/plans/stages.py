"""Pipeline stages shared by many queries."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from searoom.jobs.clean_store import CleanStore
from searoom.operators import cleaning
from searoom.operators.encounters import find_candidates
from searoom.operators.episodes import encounter_episodes
from searoom.operators.tracks import track_points
from searoom.settings import DEFAULTS, Settings
from searoom.sources.reports import read_reports
from searoom.sources.scratch import new_output_folder, materialize
from searoom.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineStages:
    """Lazily built DataFrames for each stage of the search pipeline over a data folder.

    The folder may also be a stored table of clean positions. In that case `clean` and its
    downstream stages are available, and no raw reports are read.
    """

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS

    @cached_property
    def raw(self) -> DataFrame:
        """The raw reports, as received."""
        return read_reports(self.spark, self.data_dir)

    @cached_property
    def valid(self) -> DataFrame:
        """The valid reports."""
        return cleaning.valid_reports(self.raw, self.settings)

    @cached_property
    def in_area(self) -> DataFrame:
        """The valid reports in the search area."""
        return cleaning.area_positions(self.raw, self.settings)

    @cached_property
    def steps(self) -> DataFrame:
        """The reports in the search area, with duplicate counts and implied speeds."""
        return cleaning.implied_speeds(self.in_area, self.settings)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean reports with duplicate counts, materialized for reuse."""
        store = CleanStore(self.spark, self.data_dir)
        if store.exists:
            return store.counted()
        return cleaning.filter_moving_traffic(self.steps, self.settings)

    @cached_property
    def candidates(self) -> DataFrame:
        """The encounter candidates."""
        return find_candidates(self.clean, self.settings)

    @cached_property
    def episodes(self) -> DataFrame:
        """The encounter episodes, materialized for reuse."""
        return materialize(encounter_episodes(self.candidates, self.settings))

    def points(self, through: str = "cog") -> DataFrame:
        """Return the track points, with the columns up to `through`."""
        return track_points(self.valid, through)

    def table(self, name: str) -> DataFrame:
        """Read the named table from the data folder."""
        return read_table(self.spark, self.data_dir, name)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return `output_dir` if given, otherwise a new output folder."""
    folder = output_dir or new_output_folder(spark, label)
    log.info("%s writes to %s", label, folder)
    return folder
