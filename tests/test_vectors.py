
import pytest

from labelscope.plans import vectors as vx
from oracle import assert_same_rows


@pytest.mark.parametrize("name", sorted(vx.REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(vx, name)(spark, data_dir), data_dir, vx.REFERENCE_SQL[name])
