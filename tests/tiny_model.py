"""Minimal boosting settings for testing jobs end to end when model accuracy does not matter."""

from starcast.models.tree_growth import BoostingParams

_SETTINGS = {"n_trees": 4, "max_depth": 2, "learning_rate": 0.1}

TINY_BOOSTING_PARAMS = BoostingParams(**_SETTINGS, overlap=True)
TINY_CLI_OPTIONS = [
    f"--{name.replace('_', '-')}={value}" for name, value in _SETTINGS.items()
]
