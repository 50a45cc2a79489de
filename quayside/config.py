"""Config file loading and factory functions for the configured sources."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.runtime import create_local_df, ensure_parallelism
from quayside.sources.buckets import Bucket, FolderBucket, VersionedBucket
from quayside.sources.database import Database
from quayside.sources.feeds import FeedServers, RecordedFeeds
from quayside.sources.http import HttpFeeds, RequestPolicy
from quayside.sources.jdbc import JdbcDatabase
from quayside.sources.parquet import ParquetDatabase
from quayside.sources.sqlite import SqliteDatabase

try:
    import yaml
except ImportError:
    yaml = None

Settings = Mapping[str, Any]
# Already parsed settings, or the path to a YAML or JSON file.
Config = Settings | str | os.PathLike


def read_config(config: Config, variables: Mapping[str, str] | None = None) -> Settings:
    """Read a config file, substituting each ``${name}`` from ``variables`` or the environment.

    ``variables`` takes precedence. If ``config`` is already a mapping, it is returned unchanged.
    """
    if isinstance(config, Mapping):
        return config
    settings = _parse_config_file(Path(config))
    if not isinstance(settings, Mapping):
        raise ValueError(f"{config} holds no settings")
    return _substitute_variables(settings, {**os.environ, **(variables or {})})


def open_database(spark: SparkSession, settings: Settings) -> Database:
    """Open the database given by ``host`` and ``db_type``, passing other keys as options.

    ``sqlite`` opens the file ``<host>.db``, ``parquet`` the folder ``host``, and ``jdbc`` the
    URL ``host``. ``postgresql`` and ``mysql`` also take a ``database`` and optionally a ``port``.
    """
    options = dict(settings)
    db_type = options.pop("db_type")
    host = options.pop("host")
    if db_type == "sqlite":
        return SqliteDatabase(spark, f"{host}.db")
    if db_type == "parquet":
        return ParquetDatabase(spark, host, **options)
    if db_type == "jdbc":
        return JdbcDatabase(spark, host, **options)
    if db_type in ("postgresql", "mysql"):
        address = f"{host}:{options.pop('port')}" if "port" in options else host
        url = f"jdbc:{db_type}://{address}/{options.pop('database')}"
        return JdbcDatabase(spark, url, **options)
    raise ValueError(f"unknown db_type {db_type!r}")


def open_bucket(spark: SparkSession, settings: Settings) -> Bucket:
    """Open a versioned bucket from the ``history`` Parquet dataset, or the folder at ``root``."""
    if "history" in settings:
        return VersionedBucket(spark.read.parquet(settings["history"]))
    return FolderBucket(spark, settings["root"])


def open_files(spark: SparkSession, settings: Settings, suffix: str) -> DataFrame:
    """Return one row per file, with the file identifier in the first column.

    Files are read from a Parquet ``dataset`` or from the bucket objects under ``prefix``.
    """
    if "dataset" in settings:
        return ensure_parallelism(spark.read.parquet(settings["dataset"]))
    return open_bucket(spark, settings).objects(settings.get("prefix", ""), suffix)


def open_feeds(spark: SparkSession, settings: Settings) -> FeedServers:
    """Open live ``servers`` (feed id to base URL), or recorded ``archives`` and ``polls``."""
    if "servers" in settings:
        servers = [(int(feed_id), url) for feed_id, url in settings["servers"].items()]
        servers_df = create_local_df(spark, servers, "feed_id bigint, base_url string")
        return HttpFeeds(servers_df, RequestPolicy(**settings.get("requests", {})))
    polls = spark.read.parquet(settings["polls"]) if "polls" in settings else None
    return RecordedFeeds(spark.read.parquet(settings["archives"]), polls)


def _parse_config_file(path: Path) -> Any:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    if yaml is None:
        raise ImportError(f"reading {path} needs PyYAML")
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as exc:
        raise ValueError(f"{path} is not valid YAML: {exc}") from None


def _substitute_variables(value: Any, variables: Mapping[str, str]) -> Any:
    if isinstance(value, Mapping):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_variables(item, variables) for item in value]
    if isinstance(value, str):
        try:
            return re.sub(r"\$\{(\w+)\}", lambda match: variables[match[1]], value)
        except KeyError as exc:
            raise ValueError(
                f"the config uses the variable {exc}, which is not set"
            ) from None
    return value
