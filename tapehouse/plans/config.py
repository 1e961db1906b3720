"""Source and output configuration for a warehouse run."""

import os
import re
import tomllib
from collections.abc import Iterator, Mapping
from dataclasses import MISSING, dataclass, fields
from typing import Any

from tapehouse.plans.silver import SILVER_SOURCES
from tapehouse.schemas import TABLE_SCHEMAS
from tapehouse.sources.connectors import DocumentSource, FileSource, JdbcSource, Source

SOURCE_KINDS = {"files": FileSource, "jdbc": JdbcSource, "documents": DocumentSource}
OPTIONAL_SOURCES = [table for table in TABLE_SCHEMAS if table not in SILVER_SOURCES]

_VARIABLE_PATTERN = re.compile(r"\$\{(\w+)\}")


class ConfigError(ValueError):
    """The configuration is invalid. The message lists every error but never includes values."""


@dataclass(frozen=True)
class WarehouseConfig:
    sources: Mapping[str, Source]
    output_path: str
    reports_in_parts: bool
    spark_settings: Mapping[str, str]

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> "WarehouseConfig":
        """Parse ``output_path``, optional ``reports_in_parts``, and one section per source table.

        The three silver sources are required; any other configured raw table is also ingested into
        bronze. Each section has a ``kind`` from `SOURCE_KINDS` and that source type's fields. The
        optional ``spark`` section holds settings for a new session, such as connector jars.
        """
        errors = [] if settings.get("output_path") else ["output_path is not set"]
        tables = [
            *SILVER_SOURCES,
            *(table for table in OPTIONAL_SOURCES if table in settings),
        ]
        for table in tables:
            errors += _validate_section(table, settings.get(table) or {})
        if errors:
            raise ConfigError("; ".join(errors))
        sources = {table: _build_source(**settings[table]) for table in tables}
        in_parts = settings.get("reports_in_parts", False)
        return cls(
            sources, settings["output_path"], in_parts, settings.get("spark", {})
        )

    @classmethod
    def from_file(
        cls, path: str, environment: Mapping[str, str] = os.environ
    ) -> "WarehouseConfig":
        """Load a TOML file, expanding ``${NAME}`` from the environment to keep secrets out of it."""
        with open(path, "rb") as file:
            settings = tomllib.load(file)
        missing: set[str] = set()

        def resolve_variable(match: re.Match) -> str:
            if match[1] not in environment:
                missing.add(match[1])
            return environment.get(match[1], "")

        def expand(value: Any) -> Any:
            if isinstance(value, dict):
                return {key: expand(item) for key, item in value.items()}
            return (
                _VARIABLE_PATTERN.sub(resolve_variable, value)
                if isinstance(value, str)
                else value
            )

        expanded = expand(settings)
        if missing:
            raise ConfigError(
                f"environment variables are not set: {', '.join(sorted(missing))}"
            )
        return cls.from_mapping(expanded)


def _build_source(kind: str, **settings: Any) -> Source:
    return SOURCE_KINDS[kind](**settings)


def _validate_section(table: str, section: Mapping[str, Any]) -> Iterator[str]:
    if section.get("kind") not in SOURCE_KINDS:
        yield f"{table}.kind must be one of {', '.join(SOURCE_KINDS)}"
        return
    known_fields = {
        field.name: field for field in fields(SOURCE_KINDS[section["kind"]])
    }
    for name in sorted(section.keys() - known_fields.keys() - {"kind"}):
        yield f"{table}.{name} is not a known setting"
    for name, field in known_fields.items():
        is_required = field.default is MISSING and field.default_factory is MISSING
        is_blank = (
            section.get(name) is None if name == "password" else not section.get(name)
        )
        if is_required and is_blank:
            yield f"{table}.{name} is not set"
