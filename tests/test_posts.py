import pytest

from labelscope.plans import posts as px
from oracle import assert_same_rows


@pytest.mark.parametrize("name", sorted(px.REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(px, name)(spark, data_dir), data_dir, px.REFERENCE_SQL[name])
