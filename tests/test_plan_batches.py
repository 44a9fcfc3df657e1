"""Plans of many periods at once: bounded memory, and inputs that are worked out only once."""

import numpy as np
import pandas as pd

from meterflow.jobs import common, provisioning
from meterflow.plans.horizon import horizon_plan_udf


def test_plans_leave_python_as_arrays():
    forecast = pd.Series([np.arange(20.0), np.ones(20)])
    found = horizon_plan_udf(n=12).func(forecast, *[pd.Series([v, v]) for v in (3, 1, 2.0, 2.0)])
    assert [type(plan) for plan in found] == [np.ndarray] * 2 and all(len(plan) == 12 for plan in found)


def test_policies_share_one_demand(spark, small_dir, tmp_path, monkeypatch):
    made = []
    arrays = common.demand_arrays
    monkeypatch.setattr(common, "demand_arrays", lambda clean: made.append(1) or arrays(clean))
    assert provisioning.policy_regret(spark, small_dir, str(tmp_path / "out")).count()
    assert len(made) == 1
