import json
from dataclasses import asdict
from importlib import resources

import pytest

from weirline import InvalidSettings, JobSettings, TableSettings, read_settings
from weirline.cli import load_command, maintain_command
from weirline.plans import shop
from weirline.settings import validate_settings_table

MINIMAL_SETTINGS = {
    "job_name": "orders",
    "topic": "shop.orders",
    "target_path": "tables/orders",
    "checkpoint_path": "checkpoints/orders",
    "partition_columns": [],
}


def written(tmp_path, content, filename="job.json"):
    path = tmp_path / filename
    path.write_text(content if isinstance(content, str) else json.dumps(content))
    return path


def get_validation_errors(settings):
    try:
        JobSettings.from_mapping(settings)
    except InvalidSettings as exc:
        return exc.problems
    return []


def test_unset_settings_use_defaults(tmp_path):
    (job,) = read_settings(written(tmp_path, MINIMAL_SETTINGS | {"write_mode": None}))
    assert (
        job.write_mode,
        job.primary_keys,
        job.max_offsets_per_trigger,
    ) == ("append", (), 100_000)
    assert (job.optimize_after_write, job.vacuum_enabled) == (True, False)
    assert (job.vacuum_retention_hours, job.evolve_schema, job.apply_deletes) == (
        168,
        True,
        False,
    )
    assert (job.json_columns, job.transforms, job.transform_settings) == ({}, (), {})


def test_explicit_settings_round_trip_and_preserve_primary_key_order(tmp_path):
    settings = MINIMAL_SETTINGS | {
        "write_mode": "upsert",
        "primary_keys": ("order_id", "item_id"),
        "partition_columns": ("dt",),
        "bootstrap_servers": "broker.example:9092",
        "registry_url": "http://registry.example:8081",
        "json_columns": {"metadata": "string"},
        "vacuum_retention_hours": 336,
    }
    (job,) = read_settings(written(tmp_path, settings))
    assert {name: asdict(job)[name] for name in settings} == settings


@pytest.mark.parametrize("name", MINIMAL_SETTINGS)
def test_missing_required_setting_is_reported(name):
    assert get_validation_errors(MINIMAL_SETTINGS | {name: None}) == [name]


@pytest.mark.parametrize(
    "change, problem",
    [
        ({"topic": ""}, "topic"),
        ({"write_mode": "Upsert"}, "write_mode"),
        ({"write_mode": "upsert"}, "primary_keys"),
        ({"primary_keys": "order_id"}, "primary_keys"),
        ({"max_offsets_per_trigger": 0}, "max_offsets_per_trigger"),
        ({"max_offsets_per_trigger": True}, "max_offsets_per_trigger"),
        ({"vacuum_enabled": "false"}, "vacuum_enabled"),
        ({"time_column": "updated_at"}, "transform"),
        ({"json_columns": {"metadata": "explode"}}, "json_columns"),
        ({"apply_deletes": True}, "apply_deletes"),
        ({"primary_key": ["order_id"]}, "unknown setting primary_key"),
    ],
)
def test_invalid_settings_are_reported_by_name(change, problem):
    assert get_validation_errors(MINIMAL_SETTINGS | change) == [problem]


def test_table_settings_do_not_require_topic_or_checkpoint():
    assert TableSettings(target_path="t", partition_columns=[]).partition_columns == ()


@pytest.mark.parametrize(
    "content", [None, "", '{"job_name": ', "[]", "{}", '{"jobs": []}']
)
def test_missing_empty_and_malformed_files_are_rejected(tmp_path, content):
    with pytest.raises(InvalidSettings):
        read_settings(
            tmp_path / "absent.json" if content is None else written(tmp_path, content)
        )


def test_job_group_inherits_top_level_and_included_settings(tmp_path):
    written(tmp_path, MINIMAL_SETTINGS | {"vacuum_enabled": True}, "base.json")
    group_toml = """
        include = "base.json"
        max_offsets_per_trigger = 5
        [[jobs]]
        job_name = "first"
        [[jobs]]
        max_offsets_per_trigger = 9
    """
    jobs = read_settings(written(tmp_path, group_toml, "group.toml"))
    assert [
        (j.job_name, j.max_offsets_per_trigger, j.vacuum_enabled) for j in jobs
    ] == [
        ("first", 5, True),
        ("orders", 9, True),
    ]


def test_settings_file_cannot_include_itself(tmp_path):
    with pytest.raises(InvalidSettings, match="include"):
        read_settings(written(tmp_path, MINIMAL_SETTINGS | {"include": "job.json"}))


def test_only_relative_paths_are_resolved_against_base_directory():
    job = JobSettings(
        **MINIMAL_SETTINGS, log_path="hdfs://lake/log", registry_path="/schemas"
    ).under("/home")
    assert (job.target_path, job.checkpoint_path) == (
        "/home/tables/orders",
        "/home/checkpoints/orders",
    )
    assert (job.log_path, job.registry_path) == ("hdfs://lake/log", "/schemas")


def test_bundled_settings_files_are_valid():
    files = list((resources.files("weirline") / "jobs").iterdir())
    assert files and all(map(read_settings, files))


def test_settings_table_validation_matches_per_job_validation(spark, sample_dir):
    settings_df = shop.read(spark, sample_dir, "job_settings")
    errors_by_file = dict(
        validate_settings_table(settings_df)
        .select("settings_file", "problems")
        .collect()
    )
    for row in settings_df.collect():
        settings = row.asDict()
        assert errors_by_file[settings.pop("settings_file")] == ",".join(
            get_validation_errors(settings)
        )


@pytest.mark.parametrize("command", [load_command, maintain_command])
def test_commands_require_exactly_one_valid_settings_file(command, tmp_path, capsys):
    valid_path = str(written(tmp_path, MINIMAL_SETTINGS))
    invalid_path = str(
        written(tmp_path, MINIMAL_SETTINGS | {"write_mode": "replace"}, "bad.json")
    )
    for argv in ([], [valid_path, valid_path], [invalid_path]):
        with pytest.raises(SystemExit) as exc_info:
            command(argv)
        assert exc_info.value.code == 2
    assert "invalid settings: write_mode" in capsys.readouterr().err
