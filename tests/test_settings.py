"""Test JSON configuration parsing and resolution of the session's shared directory."""

from types import SimpleNamespace

import pytest

from candlemill import Settings
from candlemill.session import get_shared_dir


def test_omitted_settings_use_defaults():
    settings = Settings.from_json(
        '{"features": {"sma_periods": [3]}, "training": {"long_horizon": 5}}'
    )
    assert settings.features.model_columns[4:] == [
        "return_lag5",
        "sma_3",
        "mom_7",
        "vol_14",
        "volume",
    ]
    assert [horizon.target for horizon in settings.training.horizons] == [
        "y_day1",
        "y_5",
    ]
    assert settings.data == Settings().data


@pytest.mark.parametrize(
    "text",
    [
        '{"feature": {}}',
        '{"features": {"sma_period": [3]}}',
        '{"features": {"lag_periods": [0]}}',
        '{"features": {"lag_periods": [1, 1]}}',
        '{"training": {"test_size": 1}}',
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_json(text)


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))
