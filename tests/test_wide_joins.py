"""Wide feature rows meet their keys by sorting: broadcast, all of them would pass through the driver."""

from tabspark.plans import guest_models
from tabspark.sources.tables import load


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_guest_features_are_not_broadcast(spark, sf0001):
    found = plan(guest_models.guest_features(load(spark, sf0001, "guests"))[0])
    assert "SortMergeJoin" in found and "Broadcast" not in found
