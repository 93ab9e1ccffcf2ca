"""Load job settings, with their defaults and validation rules."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import MISSING, dataclass, field, fields, replace
from pathlib import Path
from types import UnionType
from typing import Any, NamedTuple, Self, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Together these three settings configure the built-in partition transform.
PARTITION_TRANSFORM_KEYS = ("time_column", "partition_name", "partition_format")
_PATH_SETTINGS = (
    "target_path",
    "checkpoint_path",
    "dead_letter_path",
    "log_path",
    "registry_path",
)


class InvalidSettings(ValueError):
    """Raised when settings fail validation. ``problems`` lists the failures."""

    def __init__(self, problems: list[str]):
        super().__init__(f"invalid settings: {', '.join(problems)}")
        self.problems = problems


class _ValidationRule(NamedTuple):
    """A rule with a Python predicate for a settings object and a SQL one for a settings table."""

    problem: str
    is_broken: Callable[[Any], bool]
    is_broken_sql: str


def _required_rule(name: str) -> _ValidationRule:
    return _ValidationRule(
        name, lambda s: not getattr(s, name, True), f"coalesce({name}, '') = ''"
    )


_VALIDATION_RULES = (
    *map(_required_rule, ("job_name", "topic", "target_path", "checkpoint_path")),
    _ValidationRule(
        "partition_columns",
        lambda s: s.partition_columns is None,
        "partition_columns IS NULL",
    ),
    _ValidationRule(
        "write_mode",
        lambda s: s.write_mode not in ("append", "upsert"),
        "write_mode NOT IN ('append', 'upsert')",
    ),
    _ValidationRule(
        "primary_keys",
        lambda s: s.write_mode == "upsert" and not s.primary_keys,
        "write_mode = 'upsert' AND size(primary_keys) = 0",
    ),
    _ValidationRule(
        "max_offsets_per_trigger",
        lambda s: getattr(s, "max_offsets_per_trigger", 1) < 1,
        "max_offsets_per_trigger < 1",
    ),
    _ValidationRule(
        "transform",
        lambda s: sum(getattr(s, name) is not None for name in PARTITION_TRANSFORM_KEYS)
        in (1, 2),
        f"size(array_compact(array({', '.join(PARTITION_TRANSFORM_KEYS)}))) IN (1, 2)",
    ),
)


@dataclass(frozen=True, kw_only=True)
class TableSettings:
    """Settings for writing batches to a table. See the README for details on each setting."""

    target_path: str | None = None
    partition_columns: tuple[str, ...] | None = None
    write_mode: str = "append"
    primary_keys: tuple[str, ...] = ()

    match_partitions: bool = True
    newer_by: str | None = None
    apply_deletes: bool = False
    evolve_schema: bool = True
    merge_every_batches: int = 1
    batches_in_flight: int | None = None

    json_columns: Mapping[str, str] = field(default_factory=dict)
    transforms: tuple[str, ...] = ()
    transform_settings: Mapping[str, str] = field(default_factory=dict)
    time_column: str | None = None
    partition_name: str | None = None
    partition_format: str | None = None

    optimize_after_write: bool = True
    vacuum_enabled: bool = False
    vacuum_retention_hours: int = 168

    def __post_init__(self) -> None:
        type_hints = get_type_hints(type(self))
        for name in type_hints:
            if isinstance(getattr(self, name), list):
                object.__setattr__(self, name, tuple(getattr(self, name)))
        type_errors = [
            name
            for name in type_hints
            if not _has_type(getattr(self, name), type_hints[name])
        ]
        problems = type_errors or self._problems()
        if problems:
            raise InvalidSettings(problems)

    def _problems(self) -> list[str]:
        problems = [rule.problem for rule in _VALIDATION_RULES if rule.is_broken(self)]
        modes = {mode.partition("<")[0] for mode in self.json_columns.values()}
        if not modes <= {"string", "struct"}:
            problems.append("json_columns")
        if self.batches_in_flight is not None and self.batches_in_flight < 1:
            problems.append("batches_in_flight")
        if self.merge_every_batches < 1:
            problems.append("merge_every_batches")
        if self.write_mode == "append":
            problems += [
                name for name in ("newer_by", "apply_deletes") if getattr(self, name)
            ]
        return problems

    @classmethod
    def from_mapping(cls, raw_settings: Mapping[str, Any]) -> Self:
        """Build settings from a parsed file or table row, treating null values as unset."""
        provided = {
            name: value for name, value in raw_settings.items() if value is not None
        }
        unknown_keys = sorted(
            provided.keys() - {setting.name for setting in fields(cls)}
        )
        if unknown_keys:
            raise InvalidSettings([f"unknown setting {name}" for name in unknown_keys])
        return cls(**provided)


@dataclass(frozen=True, kw_only=True)
class JobSettings(TableSettings):
    """Settings for loading a topic into a table. Batches are small, so many are merged at once."""

    job_name: str | None = None
    job_group: str | None = None
    topic: str | None = None
    checkpoint_path: str | None = None
    max_offsets_per_trigger: int = 100_000
    merge_every_batches: int = 500

    log_path: str = "topic_log.parquet"
    bootstrap_servers: str | None = None
    registry_path: str = "schema_versions.parquet"
    registry_url: str | None = None
    stop_on_bad_message: bool = False
    dead_letter_path: str | None = None

    def under(self, base_dir: str) -> Self:
        """Return a copy of these settings with relative paths resolved against ``base_dir``."""
        paths = {
            name: getattr(self, name) for name in _PATH_SETTINGS if getattr(self, name)
        }
        relative = [
            name for name, path in paths.items() if path[0] != "/" and ":/" not in path
        ]
        return replace(self, **{name: f"{base_dir}/{paths[name]}" for name in relative})


def _has_type(value: Any, expected_type: Any) -> bool:
    """Check a value against its declared type. Tuple items and mapping values must be strings."""
    origin = get_origin(expected_type)
    if origin is UnionType:
        return any(
            _has_type(value, member_type) for member_type in get_args(expected_type)
        )
    if origin is tuple:
        return isinstance(value, tuple) and all(isinstance(item, str) for item in value)
    if origin is Mapping:
        return isinstance(value, Mapping) and all(
            isinstance(item, str) for item in value.values()
        )
    return type(value) is expected_type


def read_settings(path: str | Path) -> list[JobSettings]:
    """Read job settings from a JSON or TOML file, apply defaults and validate them.

    A file defines either one job or a ``jobs`` list whose entries inherit the top-level settings.
    ``include`` names another file, relative to this one, that supplies values for unset settings.
    """
    shared_settings = _read_with_includes(Path(path))
    jobs = shared_settings.pop("jobs", [{}])
    if not (
        jobs and isinstance(jobs, list) and all(isinstance(job, dict) for job in jobs)
    ):
        raise InvalidSettings(["jobs"])
    return [JobSettings.from_mapping(shared_settings | job) for job in jobs]


def _read_with_includes(
    path: Path, include_stack: tuple[Path, ...] = ()
) -> dict[str, Any]:
    try:
        text = path.read_text(encoding="utf-8")
        raw_settings = (
            tomllib.loads(text) if path.suffix == ".toml" else json.loads(text)
        )
    except (OSError, ValueError) as error:
        raise InvalidSettings([f"cannot read {path}: {error}"]) from error
    if not isinstance(raw_settings, dict):
        raise InvalidSettings([f"{path} does not hold named settings"])
    include = raw_settings.pop("include", None)
    if include is None:
        return raw_settings
    if not isinstance(include, str) or path.resolve() in include_stack:
        raise InvalidSettings(["include"])
    return (
        _read_with_includes(path.parent / include, (*include_stack, path.resolve()))
        | raw_settings
    )


def validate_settings_table(settings_df: DataFrame) -> DataFrame:
    """Fill in defaults for a table with one job per row, and add ``problems`` and ``is_valid``."""
    defaults = {
        setting.name: F.coalesce(
            setting.name,
            F.lit([] if setting.default == () else setting.default).cast(
                settings_df.schema[setting.name].dataType
            ),
        )
        for setting in fields(JobSettings)
        if setting.name in settings_df.columns
        and setting.default not in (None, MISSING)
    }
    violations = [
        F.when(F.expr(rule.is_broken_sql), rule.problem) for rule in _VALIDATION_RULES
    ]
    return (
        settings_df.withColumns(defaults)
        .withColumn("problems", F.concat_ws(",", *violations))
        .withColumn("is_valid", F.col("problems") == "")
    )
