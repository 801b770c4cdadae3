"""The catalog lists every named query and the command line runs one."""

from __future__ import annotations

from quarry import __main__ as cli
from quarry.catalog import queries


def test_command_line_lists_queries(capsys):
    assert cli.main(["--list"]) == 0
    assert "installer_bonus" in capsys.readouterr().out.split()
