"""Users' equations are summed where their ratings meet, without a partial sum of nearly every rating."""

import pytest

from tessera.operators import als as al


def summed_before_dealt(df) -> bool:
    """Whether the plan, printed from its last step to its first, has a partial sum before the last shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.index("partial_sum") > plan.index("Exchange")


@pytest.mark.parametrize("step", [al.normal_equations, al.half_step, al.equal_component_step])
def test_ratings_are_dealt_before_they_are_summed(spark, step):
    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(12) for m in range(7) if (u + m) % 3]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    items = al.initial_factors(ratings, "movie_id", init="constant")
    whole, parts = (step(ratings, items, "user_id", "movie_id", few=few) for few in (True, False))
    assert not summed_before_dealt(whole) and summed_before_dealt(parts)
    want = {r[0]: r[-1] for r in parts.collect()}
    got = {r[0]: r[-1] for r in whole.collect()}
    assert got.keys() == want.keys() == set(range(12))
    assert all(got[u] == pytest.approx(want[u]) for u in got)
