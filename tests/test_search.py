import datetime as dt

import pytest

from shopflow.operators import search as ops
from shopflow.plans import reference_sql, search
from shopflow.sources.schemas import SALES_DAYCOUNT
from tests.oracle import compare, duck

QUERIES = ["sales_search_page", "sales_search_count", "sales_gender_share", "sales_age_band_share", "daily_sales_export"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    got, want = compare(getattr(search, name)(spark, data_dir), duck(data_dir), reference_sql(name))
    assert got == want


D = dt.date(2024, 3, 8)


def _sales(spark, rows):
    full = []
    for user, sku, gender, age, name, day in rows:
        full.append((user, sku, gender, age, "1", 1.0, name, None, None, None, None, None, None, None, None, 1, 1, 1.0, day))
    return spark.createDataFrame(full, SALES_DAYCOUNT)


def test_keyword_rules_and_pages(spark):
    # Made-up sales rows for the test.
    rows = [
        ("1", "a", "M", 19, "Red  Watch Pro", D),
        ("1", "a", "M", 19, "Red  Watch Pro", D),
        ("2", "b", "F", 20, "WATCH red", D),
        ("3", "c", None, 30, "Ünïcode Watch", D),
        ("4", "d", "F", 31, None, D),
        ("5", "e", "M", None, "red watch", D + dt.timedelta(days=1)),
        ("0", "z", "F", 45, "Blue watch", D),
    ]
    df = _sales(spark, rows)
    assert ops.count_matches(ops.matches(df, D, "watch RED")).first().matches == 3
    assert ops.count_matches(ops.matches(df, D, "  ")).first().matches == 6
    assert ops.count_matches(ops.matches(df, D, None)).first().matches == 6
    assert ops.count_matches(ops.matches(df, D, "ünïcode")).first().matches == 1
    assert ops.count_matches(ops.matches(df, D, "nothing")).first().matches == 0
    found = ops.matches(df, D, None)
    pages = [r.user_id for o in range(0, 6, 2) for r in ops.page(found, o, 10).limit(2).collect()]
    first = [r.user_id for r in ops.page(found, 0, 10).collect()]
    assert first == ["0", "1", "1", "2", "3", "4"]
    seen = [r.user_id for o in (0, 10) for r in ops.page(found, o, 10).collect()]
    assert seen == first and len(pages) == 6
    with pytest.raises(ValueError):
        ops.page(found, 0, 7)
    bands = {r.age_band: (r.rows, r.share) for r in ops.age_band_share(found).collect()}
    assert bands == {"under_20": (2, 2 / 6), "20_to_30": (2, 2 / 6), "over_30": (2, 2 / 6)}
    genders = {r.user_gender: r.rows for r in ops.gender_share(found).collect()}
    assert genders == {"M": 2, "F": 3, None: 1}
    assert ops.gender_share(ops.matches(df, D, "nothing")).count() == 0
