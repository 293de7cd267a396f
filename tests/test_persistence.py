"""Fitted preprocessors and models score the same after saving and loading."""

import numpy as np
from pyspark.ml import PipelineModel
from millsense.operators.split import eligible_readings
from millsense.plans.registry import source_fingerprint


def test_changed_source_gives_a_new_registry_entry(tmp_path):
    (tmp_path / "llm").mkdir()
    (tmp_path / "schema.py").write_text("SENSORS = ['a']")
    before = source_fingerprint(tmp_path)
    (tmp_path / "llm" / "text.py").write_text("X = 1")
    assert source_fingerprint(tmp_path) == before
    (tmp_path / "schema.py").write_text("SENSORS = ['a', 'b']")
    assert source_fingerprint(tmp_path) != before
