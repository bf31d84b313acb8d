"""The settings of a deployment, read from one TOML file. ``examples/settings.toml`` explains every key.

Each section is a dataclass, so a misspelt or missing key is reported before any job starts. A job needs only the
sections it uses. Passwords never stand in the file.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.feed.responses import CoinSelection
from tickloom.functions.time import MINUTE
from tickloom.jobs.analytics import ServingTables
from tickloom.market.ticks import LOOKBACK
from tickloom.sources.dataset import read_files, stream_files
from tickloom.sources.serving import PASSWORD_ENV_VAR, Database, FolderStore, Store
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topic import ACK_TIMEOUT_SECONDS, FolderTopic, KafkaTopic, Topic
from tickloom.streaming.runner import DEFAULT_TRIGGER


class SettingsError(ValueError):
    """Raised when the settings are invalid or missing something a job requires."""


@dataclass(frozen=True)
class ResponseSettings:
    """Landing path and file format for provider responses."""

    path: str
    format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_files(spark, self.path, schemas.RESPONSE_SCHEMA, self.format)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, schemas.RESPONSE_SCHEMA, self.format)


@dataclass(frozen=True)
class CoinSettings:
    """Filters that select which coins in a response are published. ``watchlists`` is a table path."""

    ids: Sequence[str] | None = None
    watchlists: str | None = None
    page_size: int | None = None
    page: int = 1

    def selection(self, spark: SparkSession) -> CoinSelection:
        watchlists_df = (
            read_files(spark, self.watchlists, schemas.WATCHLIST_SCHEMA)
            if self.watchlists
            else None
        )
        return CoinSelection(self.ids, watchlists_df, self.page_size, self.page)


@dataclass(frozen=True)
class TopicSettings:
    """Settings for a Kafka topic (``servers`` and ``name``) or a file-based topic (``folder``)."""

    servers: str | None = None
    name: str | None = None
    folder: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    ack_seconds: float = ACK_TIMEOUT_SECONDS

    def __post_init__(self) -> None:
        if bool(self.folder) == bool(self.servers and self.name):
            raise SettingsError("[topic] needs either servers and name, or a folder")

    def open(self) -> Topic:
        if self.folder:
            return FolderTopic(self.folder, self.options)
        return KafkaTopic(self.servers, self.name, self.options, self.ack_seconds)


@dataclass(frozen=True)
class TickSettings:
    """Path of the tick table, and whether it is also partitioned by hour."""

    path: str
    by_hour: bool = False

    def open(self) -> TickTable:
        return TickTable(self.path, self.by_hour)


@dataclass(frozen=True)
class StreamSettings:
    """Root ``folder`` for each stream's checkpoint and tables, and the streaming trigger."""

    folder: str
    trigger: str = DEFAULT_TRIGGER

    def folder_of(self, stream_name: str) -> str:
        """Return the subfolder for the given stream."""
        return f"{self.folder}/{stream_name}"


@dataclass(frozen=True)
class StoreSettings:
    """Settings for a JDBC database (``url`` and ``user``) or a ``folder`` of Parquet tables."""

    url: str | None = None
    user: str | None = None
    password_variable: str = PASSWORD_ENV_VAR
    properties: Mapping[str, str] = field(default_factory=dict)
    folder: str | None = None

    def __post_init__(self) -> None:
        if bool(self.folder) == bool(self.url and self.user):
            raise SettingsError("[store] needs either url and user, or a folder")

    def open(self, spark: SparkSession) -> Store:
        if self.folder:
            return FolderStore(spark, self.folder)
        return Database.log_in(
            spark, self.url, self.user, self.password_variable, self.properties
        )


@dataclass(frozen=True)
class CycleSettings:
    """Lookback window, output tables and run log location (``runs``) for the analytics cycle."""

    lookback_minutes: float = LOOKBACK / MINUTE
    metrics_table: str = ServingTables.metrics
    gainers_table: str = ServingTables.gainers
    losers_table: str = ServingTables.losers
    runs: str | None = None

    @property
    def lookback(self) -> timedelta:
        return timedelta(minutes=self.lookback_minutes)

    @property
    def tables(self) -> ServingTables:
        return ServingTables(self.metrics_table, self.gainers_table, self.losers_table)


_SECTIONS = {
    "responses": ResponseSettings,
    "coins": CoinSettings,
    "topic": TopicSettings,
    "ticks": TickSettings,
    "streams": StreamSettings,
    "store": StoreSettings,
    "cycle": CycleSettings,
    "spark": dict,
}


class Settings:
    """Exposes settings sections as attributes. Accessing a missing required section raises ``SettingsError``."""

    responses: ResponseSettings
    coins: CoinSettings = CoinSettings()
    topic: TopicSettings
    ticks: TickSettings
    streams: StreamSettings
    store: StoreSettings
    cycle: CycleSettings = CycleSettings()
    spark: Mapping[str, str] = MappingProxyType({})

    def __init__(self, sections: Mapping[str, Mapping]) -> None:
        for name, values in sections.items():
            if name not in _SECTIONS:
                raise SettingsError(
                    f"[{name}] is none of the sections {', '.join(_SECTIONS)}"
                )
            try:
                setattr(self, name, _SECTIONS[name](**values))
            except TypeError as error:
                raise SettingsError(f"[{name}]: {error}") from error

    def __getattr__(self, name: str):
        if name in _SECTIONS:
            raise SettingsError(f"This job needs the section [{name}] in its settings")
        raise AttributeError(name)

    @classmethod
    def load(cls, path: str) -> Settings:
        """Load and validate a TOML settings file."""
        return cls(tomllib.loads(Path(path).read_text(encoding="utf-8")))
