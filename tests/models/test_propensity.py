import logging
from math import log

from clickmill.models.propensity import OFFER_COLUMNS, PropensityModel, offer_counts
from clickmill.plans.estimates.queries import purchase_propensity_model
from tests.support import activities, activity, assert_same_rows, connect_duckdb

KNOWN_ACTIONS_SQL = "FROM activities WHERE action_code BETWEEN 0 AND 2"
SPLIT_MS_SQL = "epoch_ms(TIMESTAMP '2025-03-24')"


def log_loss(offers, predict_proba):
    return -sum(
        offer["purchase_count"] * log(predict_proba(offer))
        + (offer["row_count"] - offer["purchase_count"]) * log(1 - predict_proba(offer))
        for offer in offers
    )


def test_model_outperforms_base_rate_on_held_out_offers(spark, medium_store, caplog):
    caplog.set_level(logging.INFO, "clickmill")
    conn = connect_duckdb(medium_store)
    [(base_rate,)] = conn.sql(
        f"SELECT avg((action_code = 2)::INT) {KNOWN_ACTIONS_SQL} AND time_stamp < {SPLIT_MS_SQL}"
    ).fetchall()
    held_out = conn.sql(f"""SELECT {", ".join(OFFER_COLUMNS)}, count(*) AS row_count,
                count(*) FILTER (action_code = 2) AS purchase_count
            {KNOWN_ACTIONS_SQL} AND time_stamp >= {SPLIT_MS_SQL} GROUP BY ALL""")

    scored = purchase_propensity_model(spark, medium_store).toArrow()

    assert_same_rows(scored.drop_columns("probability"), held_out.to_arrow_table())
    offers = scored.to_pylist()
    model_loss = log_loss(offers, lambda offer: offer["probability"])
    assert model_loss <= 0.85 * log_loss(offers, lambda _: base_rate)
    assert "held-out log loss: model" in caplog.text


def test_unseen_and_extreme_offers_score_strictly_between_zero_and_one(spark):
    training_rows = [activity(), activity(action_code=2, product_discount_pct=30)] * 100
    edge_case_rows = [
        activity(product_id=-1, referrer=None, retail_price=-(2**31)),
        activity(product_discount_pct=2**31 - 1, cart_discount_pct=2**31 - 1),
    ]
    model = PropensityModel.fit(activities(spark, training_rows))

    scored = (
        model.score(offer_counts(activities(spark, edge_case_rows)))
        .orderBy("product_id")
        .collect()
    )

    assert 0 < scored[0].probability < scored[1].probability < 1


def test_training_without_purchases_predicts_small_nonzero_probability(spark):
    views_df = activities(spark, [activity()])
    assert (
        0
        < PropensityModel.fit(views_df)
        .score(offer_counts(views_df))
        .first()
        .probability
        < 0.01
    )
