"""Run a load with ``python -m weirline SETTINGS_FILE`` or by passing this file to ``spark-submit``."""

from weirline.cli import load_command

if __name__ == "__main__":
    raise SystemExit(load_command())
