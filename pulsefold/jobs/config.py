"""Refresh job configuration: source, targets and settings."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass
from datetime import date
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from pulsefold.schemas import EXPORT_ARCHIVES, OUTPUT_TABLES
from pulsefold.settings import DEFAULTS, Settings
from pulsefold.sinks.targets import CatalogTarget, ConnectorTarget, FileTarget, Target
from pulsefold.sources.drop_folder import list_drop_folder

_TARGET_KINDS = {
    "path": FileTarget,
    "connector": ConnectorTarget,
    "table": CatalogTarget,
}


class InvalidConfig(ValueError):
    """Raised when a refresh configuration has missing, unknown or invalid entries."""


@dataclass(frozen=True)
class ExportSource:
    """Export location: either a `drop_folder` or a Parquet `table` containing the file bytes."""

    drop_folder: str | None = None
    table: str | None = None

    def __post_init__(self) -> None:
        if bool(self.drop_folder) == bool(self.table):
            raise InvalidConfig("The source needs either a drop_folder or a table")

    def files(self, spark: SparkSession) -> DataFrame:
        """Return one row per source file."""
        if self.drop_folder:
            return list_drop_folder(spark, self.drop_folder)
        return spark.read.schema(EXPORT_ARCHIVES).parquet(self.table)


@dataclass(frozen=True)
class RefreshConfig:
    """A source, a target for each of the five output tables, and the analysis settings."""

    source: ExportSource
    targets: Mapping[str, Target]
    settings: Settings = DEFAULTS

    def __post_init__(self) -> None:
        if self.source is None:
            raise InvalidConfig("The configuration lacks a source")
        if missing := [key for key in OUTPUT_TABLES if not self.targets.get(key)]:
            raise InvalidConfig(
                f"The configuration lacks targets for: {', '.join(missing)}"
            )
        if unknown := [key for key in self.targets if key not in OUTPUT_TABLES]:
            raise InvalidConfig(
                f"The configuration has unknown targets: {', '.join(unknown)}"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "RefreshConfig":
        """Build a configuration from parsed JSON. See the README for the format."""
        try:
            if unknown := config.keys() - {"source", "targets", "settings"}:
                raise InvalidConfig(
                    f"The configuration has unknown sections: {sorted(unknown)}"
                )
            return cls(
                ExportSource(**config.get("source", {})),
                {
                    key: _target(entry)
                    for key, entry in config.get("targets", {}).items()
                },
                settings_from_mapping(config.get("settings", {})),
            )
        except (AttributeError, TypeError, ValueError) as error:
            raise InvalidConfig(str(error)) from error


def _target(target_config: Mapping[str, Any]) -> Target:
    for key, target_cls in _TARGET_KINDS.items():
        if key in target_config:
            return target_cls(**target_config)
    raise InvalidConfig(f"A target needs one of: {', '.join(_TARGET_KINDS)}")


def settings_from_mapping(entries: Mapping[str, Any]) -> Settings:
    """Build settings from parsed JSON, with dates in ISO format (e.g. 2024-12-31).

    Raises:
        InvalidConfig: A setting is unknown or has the wrong type, or column names conflict.
    """
    field_types = {field.name: field.type for field in fields(Settings)}
    try:
        return Settings(
            **{
                name: _from_json(value, field_types.get(name))
                for name, value in entries.items()
            }
        )
    except (AttributeError, TypeError, ValueError) as error:
        raise InvalidConfig(str(error)) from error


def _from_json(value: Any, field_type: type | None) -> Any:
    """Convert a JSON value to its declared type, leaving mismatches for `Settings` to reject."""
    if field_type is date and isinstance(value, str):
        return date.fromisoformat(value)
    if get_origin(field_type) is tuple and isinstance(value, list):
        return tuple(_from_json(item, get_args(field_type)[0]) for item in value)
    return (
        field_type(**value)
        if is_dataclass(field_type) and isinstance(value, dict)
        else value
    )
