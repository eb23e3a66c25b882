import pytest
from shopflow.plans import activity, reference_sql
from tests.oracle import compare, duck

QUERIES = [
    "first_visits_batch",
    "dau_by_day",
    "dau_by_hour",
    "new_devices_by_day",
    "match_device_startups",
    "log_decode_rejects",
    "dau_hour_compare",
    "active_devices_by_hour",
    "device_retention",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    got, want = compare(getattr(activity, name)(spark, data_dir), duck(data_dir), reference_sql(name))
    assert got == want


def _startups(spark, rows):
    return spark.createDataFrame(
        rows,
        "seq long, arrival_time timestamp, mid string, uid string, appid string, area string, os string, "
        "ch string, type string, vs string, ts long",
    )


def _ms(text):
    import datetime as dt

    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_hour_compare_shape(spark, sf001):
    out = activity.dau_hour_compare(spark, sf001, day="2030-01-01").collect()
    assert len(out) == 24 and all(r.today == 0 and r.yesterday == 0 for r in out)


def test_first_visits_plan_has_no_python(spark, sf001):
    plan = activity.dau_by_hour(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan
