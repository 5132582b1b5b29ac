import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame


@pytest.fixture
def native_only(monkeypatch):
    """Fail if a plan run by ``checkpoint`` or ``toArrow`` uses Python or a cross/nested-loop join."""

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
