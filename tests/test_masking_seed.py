"""The noise of a masked copy depends on the caller's secret seed alone."""

from __future__ import annotations

from discreet.plans import masking


def test_noise_follows_the_seed(spark, odd):
    rows = lambda seed: {r["participant_id"]: r["MENTAL_HEALTH"] for r in masking.masking_recipe_apply(spark, odd, seed).collect()}
    first = rows("one secret")
    assert first == rows("one secret")
    other = rows("another secret")
    noised = [i for i, x in first.items() if x is not None]
    assert noised and all(first[i] != other[i] for i in noised)
