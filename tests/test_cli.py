"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import sitelink
from sitelink.cli import main
from sitelink.queries import all_queries


def test_list_command_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
