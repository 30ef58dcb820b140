"""Tests for jobs that save and reload a full pipeline or per-fold models, run with their default settings."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

import foldspar
from foldspar.plans.survey import bundle

pytestmark = pytest.mark.training


def test_scoring_fails_fast_without_saved_model(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        bundle.score_survey_responses(spark, small_dir, model_path=str(tmp_path))
