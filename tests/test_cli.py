"""Tests for the CLI jobs, each of which reads the previous job's output."""

import json
import os
import shutil
import subprocess
import sys

import numpy as np
import pytest

from reelrank.cli import main


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["evaluate", "--tables", "somewhere"])
    assert "--out" in capsys.readouterr().err
