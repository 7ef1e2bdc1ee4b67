"""End-to-end build: select instruments, rank countries, sample and stage recordings, and publish trends."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from timbreline import schemas
from timbreline.operators.catalog import known_instruments, select_instruments
from timbreline.operators.census import country_totals, rank_countries, top_countries
from timbreline.operators.changes import unsampled_batch
from timbreline.operators.search import filter_searchable
from timbreline.plans.harvest import harvest_ranked_countries
from timbreline.plans.publish import CountMismatch, LoadReport, load_trends
from timbreline.plans.tables import reset_tables, save_instruments
from timbreline.settings import Settings
from timbreline.sources import files
from timbreline.sources.snapshot import Snapshot
from timbreline.sources.store import Store

log = logging.getLogger(__name__)

# Countries selected by the most recent census.
SELECTED_COUNTRIES = schemas.Table(
    "selected_countries",
    schemas.columns(
        country_code=schemas.TEXT, total=schemas.BIGINT, country_rank=schemas.INT
    ),
    key=("country_code",),
)

Counts = dict[str, int]


@dataclass(frozen=True)
class BuildInputs:
    """Input DataFrames for a build, from any source that matches the schemas in ``timbreline.schemas``."""

    catalog: DataFrame
    corpus: DataFrame
    terms: DataFrame
    candidates: DataFrame

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> BuildInputs:
        """Load all four inputs from a folder of Parquet tables."""
        return cls(
            snapshot.catalog, snapshot.corpus, snapshot.terms, snapshot.candidates
        )


@dataclass(frozen=True)
class BuildReport:
    """Row counts for a build. ``kept`` minus ``staged`` is the number of sampled rows dropped as duplicates."""

    instruments: int
    countries: int
    kept: int
    staged: int
    loaded: int


class TrendBuild:
    """A single build run, executed as a sequence of idempotent tasks.

    Completed tasks are recorded in the store under the run id. Resuming an interrupted run with the
    same id skips them, so its staged rows are not reset again. A failed task is retried up to
    ``retries`` times, ``retry_delay`` seconds apart.
    """

    def __init__(
        self,
        store: Store,
        inputs: BuildInputs,
        settings: Settings,
        run_id: str | None = None,
        retries: int = 3,
        retry_delay: float = 0,
    ) -> None:
        self.store = store
        self.inputs = inputs
        self.settings = settings
        self.run_id = run_id or uuid.uuid4().hex
        self.retries = retries
        self.retry_delay = retry_delay

    def run(self) -> BuildReport:
        """Execute the tasks that this run has not yet completed."""
        log.info("build %s with %s", self.run_id, self.settings)
        if self._once("settings", lambda: asdict(self.settings)) != asdict(
            self.settings
        ):
            raise ValueError(f"build {self.run_id} was started with other settings")
        self.store.create_tables()
        counts: Counts = {}
        # The census reads the corpus before the reset, so unreadable input leaves the previous build intact.
        for task in (
            self.choose_instruments,
            self.choose_countries,
            self.reset,
            self.harvest,
            self.publish,
        ):
            counts |= self._once(task.__name__, task)
        report = BuildReport(**counts)
        log.info("%s", report)
        return report

    def choose_instruments(self) -> Counts:
        """Select and save instruments. If none are found, the harvest uses the previously saved ones."""
        instruments = select_instruments(
            self.inputs.catalog, self.inputs.terms, self.settings.instrument_count
        )
        return {"instruments": save_instruments(self.store, instruments)}

    def choose_countries(self) -> Counts:
        """Rank countries by recording count and save the top ones."""
        corpus = filter_searchable(self.inputs.corpus, self.settings.official_only)
        countries = top_countries(
            corpus, self.inputs.candidates, self.settings.country_count
        )
        return {
            "countries": self.store.table(SELECTED_COUNTRIES).replace(countries).count
        }

    def reset(self) -> Counts:
        """Clear the previous build's output."""
        reset_tables(self.store)
        return {}

    def harvest(self) -> Counts:
        """Sample recordings from all selected countries into staging."""
        countries = self.store.table(SELECTED_COUNTRIES).read()
        return {
            "kept": harvest_ranked_countries(
                self.store, self.inputs.corpus, countries, self.settings
            ).kept
        }

    def publish(self) -> Counts:
        """Load the trend table."""
        report = load_trends(self.store)
        return {"staged": report.staged, "loaded": report.loaded}

    def _once(self, name: str, task: Callable[[], dict]) -> dict:
        spark = self.store.spark
        result_path = f"{self.store.root}/_builds/{self.run_id}/{name}.json"
        if files.exists(spark, result_path):
            log.info("%s: done earlier", name)
            return files.read_json(spark, result_path)
        result = self._with_retries(name, task)
        files.write_json(spark, result_path, result)
        return result

    def _with_retries(self, name: str, task: Callable[[], dict]) -> dict:
        for attempt in range(1, self.retries + 1):
            try:
                return task()
            except Exception:
                log.warning(
                    "%s failed; retry %d of %d",
                    name,
                    attempt,
                    self.retries,
                    exc_info=True,
                )
                time.sleep(self.retry_delay)
        return task()


def build_trends(
    store: Store, inputs: BuildInputs, settings: Settings, run_id: str | None = None
) -> BuildReport:
    """Build the trend table in a store, or resume the interrupted build with this ``run_id``."""
    return TrendBuild(store, inputs, settings, run_id).run()


def build_unsampled_trends(
    store: Store,
    catalog: DataFrame,
    corpus: DataFrame,
    candidates: DataFrame,
    settings: Settings,
) -> LoadReport:
    """Stage and publish all recordings for every catalog instrument and candidate country."""
    corpus = filter_searchable(corpus, settings.official_only)
    countries = rank_countries(country_totals(corpus, candidates))
    store.staging.replace(
        unsampled_batch(corpus, known_instruments(catalog), countries, settings.years)
    )
    report = load_trends(store)
    if report.loaded != report.staged:
        raise CountMismatch(f"not every staged row was loaded: {report}")
    return report
