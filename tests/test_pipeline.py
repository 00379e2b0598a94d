"""Tests for the four pipeline stages, individually and end to end."""

import json
from dataclasses import replace

import pandas as pd
import pytest

from keepline.jobs import features
from keepline.plans.quality_sql import PREPROCESS_SUBSCRIBERS
from keepline.settings import RunSettings
from keepline.sources.storage import MissingInputError
from keepline.sources.tables import read_table


def raise_disk_full(*_):
    raise OSError("the disk is full")


@pytest.mark.parametrize(
    "given",
    [
        {"models": ["svm"]},
        {"train_percent": 100},
        {"fold": 3},
        {"rules": {"bins": []}},
        {"metrics": ["lift"]},
        {"numeric_columns": ["tenure"], "categorical_columns": ["tenure"]},
    ],
)
def test_rejects_invalid_settings(given):
    with pytest.raises(ValueError):
        RunSettings.from_mapping(given)
