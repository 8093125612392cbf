import pytest

from labelscope.plans import model_scores as ms
from oracle import assert_same_rows


@pytest.mark.parametrize("name", sorted(ms.REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(ms, name)(spark, data_dir), data_dir, ms.REFERENCE_SQL[name])


def test_rank_auc_approx_close(spark, sf001):
    exact = {r.model: r.u for r in ms.model_rank_auc(spark, sf001).collect()}
    for r in ms.model_rank_auc_approx(spark, sf001).collect():
        assert abs(r.u_approx - exact[r.model]) <= 0.005
