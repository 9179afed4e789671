"""Check that the README stays in sync with the code."""

import re
from pathlib import Path

from tillhouse.cli import get_builtin_jobs
from tillhouse.plans.warehouse import build_star_schema

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_documented():
    assert [name for name in get_builtin_jobs() if f"| `{name}` |" not in README] == []


def test_python_example_runs(spark, odd_dir, tmp_path, capsys):
    build_star_schema(spark, odd_dir, tmp_path)
    [example] = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example.replace("/data/warehouse", str(tmp_path)), {})
    output = capsys.readouterr().out
    assert "void_spike" in output and re.findall(
        r"Bad Zone\| +(\d+)\|", output
    ) == list("12345")
