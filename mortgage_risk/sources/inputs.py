"""Read tables from the input directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortgage_risk.functions.months import MonthFilter
from mortgage_risk.sources import snapshots
from mortgage_risk.sources.landing import MANIFEST, RAW_TAPES, LandingReader
from mortgage_risk.sources.parameters import ModelParameters
from mortgage_risk.sources.schemas import SCHEMAS
from mortgage_risk.sources.store import Store


@dataclass(frozen=True)
class InputReader:
    """Reads ``<data_dir>/<table>.parquet``, a file or directory, with its declared schema.

    If the directory contains landed tapes, they are read instead of the three raw tables.
    """

    spark: SparkSession
    data_dir: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(
        self, name: str, months: MonthFilter = None, portfolio: str | None = None
    ) -> DataFrame:
        """Read an input table. For landed tapes, prune deliveries by month and portfolio."""
        if name in self.overrides:
            return self.overrides[name]
        if name in RAW_TAPES and self.landing:
            return self.landing.rows(name, months, portfolio)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def with_tables(self, **tables: DataFrame) -> InputReader:
        """Return a copy with the given tables overridden, e.g. by catalog or filtered tables."""
        return replace(self, overrides={**self.overrides, **tables})

    def latest_load(self, name: str) -> DataFrame:
        """Return the latest snapshot of a source-system table."""
        return snapshots.latest_load(self.table(name))

    def load_of_day(self, name: str, day: date) -> DataFrame:
        """Return the last snapshot of a source-system table taken on ``day``."""
        return snapshots.load_of_day(self.table(name), day)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a file stream.

        For landed tapes, the stream covers the files published so far. A compacted delivery is
        emitted again, so the consumer must tolerate duplicate rows.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if name in RAW_TAPES and self.landing:
            return reader.parquet(self.landing.pattern(name))
        # A file stream requires a directory or a glob; the glob also matches a single file.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def parameter_list(self, name: str) -> DataFrame:
        """Read a parameter set that grows with the loan book, as one ``text_value`` per ``key1``."""
        entries_df = self.table("model_parameters").filter(
            F.col("parameter_set") == name
        )
        return entries_df.groupBy("key1").agg(
            F.max_by("text_value", "key2").alias("text_value")
        )

    @cached_property
    def landing(self) -> LandingReader | None:
        """A snapshot of the landed tapes, if any. A running job does not see later deliveries."""
        store = Store(self.spark, self.data_dir).as_of()
        return LandingReader(store) if store.has(MANIFEST) else None

    @cached_property
    def parameters(self) -> ModelParameters:
        """The model's coefficients, grids and code lists."""
        return ModelParameters.read(self.table("model_parameters"))
