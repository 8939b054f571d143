import logging
import re
from random import Random
from statistics import fmean, pstdev

import pytest

from clickmill.models.uplift import estimate_uplift, evaluate_uplift
from clickmill.plans.estimates.queries import promo_uplift_model
from clickmill.schemas import PROMO_TRIAL, SHOPPER
from tests.support import make_df, read_rows, collect_sorted_rows


def make_promo_trial(spark, seed, users, looks):
    """Simulate a trial where treatment raises purchase probability from 0.2 to 0.7 for even user IDs only."""
    rng = Random(seed)
    rows = [
        (
            0,
            1001,
            user,
            None,
            10,
            40,
            treated,
            rng.random() < 0.2 + 0.5 * treated * (user % 2 == 0),
        )
        for user in range(users)
        for treated in [False, True] * looks
    ]
    return make_df(spark, PROMO_TRIAL, rows)


def test_recovers_per_user_effects_without_features_and_generalizes_to_held_out_data(
    spark,
):
    new_shopper_df = make_df(spark, SHOPPER, [{"user_id": 80}])

    estimates_df = estimate_uplift(
        make_promo_trial(spark, seed=1, users=80, looks=100), new_shopper_df
    )

    _, uplift, promote = zip(
        *collect_sorted_rows(estimates_df, "user_id", "uplift", "promote")
    )
    assert fmean(uplift[:80:2]) == pytest.approx(0.5, abs=0.05)
    assert fmean(uplift[1:80:2]) == pytest.approx(0.0, abs=0.05)
    assert uplift[80] == pytest.approx(0.25, abs=0.05)
    assert all(promote[:80:2]) and fmean(promote[1:80:2]) < 0.2
    errors = evaluate_uplift(
        estimates_df, make_promo_trial(spark, seed=2, users=80, looks=100)
    )
    assert errors.model < errors.baseline / 4


def test_estimates_cold_start_uplift_from_shopper_features(spark):
    tiers = ["basic", "gold"] * 1000 + [" Basic", "GOLD"]
    shoppers_df = make_df(
        spark, SHOPPER, [(*row, None, [None]) for row in enumerate(tiers)]
    )

    estimates_df = estimate_uplift(
        make_promo_trial(spark, seed=1, users=2000, looks=2), shoppers_df
    )

    assert collect_sorted_rows(
        estimates_df.where("user_id >= 2000"), "user_id", "promo_views", "uplift"
    ) == [
        (2000, 0, pytest.approx(0.5, abs=0.05)),
        (2001, 0, pytest.approx(0.0, abs=0.05)),
    ]


def test_empty_trial_targets_no_shoppers(spark):
    estimates_df = estimate_uplift(
        make_df(spark, PROMO_TRIAL, []), make_df(spark, SHOPPER, [(7,)])
    )

    assert collect_sorted_rows(estimates_df) == [(7, 0, 0, 0.0, False)]


def test_estimates_cover_all_shoppers_and_outperform_constant_baseline(
    spark, medium_store, caplog
):
    caplog.set_level(logging.INFO, "clickmill")
    input_rows = read_rows(medium_store, "promo_trials") + read_rows(
        medium_store, "shoppers"
    )

    estimates = promo_uplift_model(spark, medium_store).collect()

    assert sorted(row.user_id for row in estimates) == sorted(
        {row["user_id"] for row in input_rows}
    )
    assert all(-1 <= row.uplift <= 1 for row in estimates)
    assert pstdev(row.uplift for row in estimates) > 0.1
    errors = re.search(
        r"uplift error: model ([\d.]+), baseline ([\d.]+)", caplog.text
    ).groups()
    assert float(errors[0]) < float(errors[1])
