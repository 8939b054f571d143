from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from clickmill.operators import absorbing
from clickmill.operators.attribution import MAX_HUBS, removal_effects
from clickmill.plans.shoppers.queries import referrer_chain_attribution
from clickmill.sources.tables import read_activities
from tests.support import activities, activity, read_rows, collect_sorted_rows

START, WON, LOST = object(), object(), object()


def count_transitions(rows):
    paths = defaultdict(list)
    transitions = defaultdict(Counter)
    for row in rows:
        if row["referrer"] is not None and 0 <= row["action_code"] <= 2:
            paths[row["user_id"]].append(
                (row["time_stamp"], row["action_code"], row["referrer"])
            )
    for path in paths.values():
        state = START
        for _, action_code, referrer in sorted(path):
            transitions[state][referrer] += 1
            state = referrer
            if action_code == 2:
                transitions[state][WON] += 1
                state = START
        if state is not START:
            transitions[state][LOST] += 1
    return transitions


def compute_conversion_probability(transitions, removed_state=None):
    probs = defaultdict(float, {WON: 1.0})
    for _ in range(400):
        for state, out_counts in transitions.items():
            if state != removed_state:
                probs[state] = (
                    sum(n * probs[target] for target, n in out_counts.items())
                    / out_counts.total()
                )
    return probs[START]


def assert_effects_match_removal(result_df, rows):
    transitions = count_transitions(rows)
    effects = {
        referrer: 1
        - compute_conversion_probability(transitions, referrer)
        / compute_conversion_probability(transitions)
        for referrer in transitions.keys() - {START}
    }
    shares = {
        referrer: effect / sum(effects.values()) for referrer, effect in effects.items()
    }
    assert dict(
        collect_sorted_rows(result_df, "referrer", "removal_effect")
    ) == pytest.approx(effects, abs=1e-11)
    assert dict(
        collect_sorted_rows(result_df, "referrer", "credit_share")
    ) == pytest.approx(shares, abs=1e-11)


def test_removal_effects_match_brute_force(spark, odd_store):
    result_df = referrer_chain_attribution(spark, odd_store)
    assert_effects_match_removal(result_df, read_rows(odd_store, "activities"))


def test_removal_effects_are_exact_when_referrers_exceed_max_hubs(spark, odd_store):
    result_df = removal_effects(read_activities(spark, odd_store), max_hubs=2)
    assert_effects_match_removal(result_df, read_rows(odd_store, "activities"))


def test_markov_chain_too_large_for_one_task_is_batched_by_origin_state(
    spark, monkeypatch
):
    monkeypatch.setattr(absorbing, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(absorbing, "MAX_WALK_ROWS", 3)
    rows = [
        activity(
            step,
            user_id=user,
            referrer=touchpoint.lower(),
            action_code=2 * touchpoint.isupper(),
        )
        for user, path in enumerate(["habhcdH", "hacHhbDh", "ahbhdh", "hbcdhA"])
        for step, touchpoint in enumerate(path)
    ]

    assert_effects_match_removal(
        removal_effects(activities(spark, rows), max_hubs=1), rows
    )


def test_removal_effects_match_brute_force_for_many_linked_long_tail_referrers(spark):
    rng = Random(5)
    referrers = ["site"] * 6000 + [f"blog {i}" for i in range(3000)]
    rows = [
        activity(
            i,
            user_id=i // 12,
            referrer=rng.choice(referrers),
            action_code=2 * (i % 7 == 0),
        )
        for i in range(60_000)
    ]
    transitions = count_transitions(rows)
    state_index = {state: i for i, state in enumerate([WON, LOST, *transitions])}
    edges = [
        (state_index[state], state_index[target], count / total)
        for state, out_counts in transitions.items()
        for total in [out_counts.total()]
        for target, count in out_counts.items()
    ]
    sources, targets, transition_probs = map(np.array, zip(*edges))

    def compute_conversion_without(referrer):
        probs = np.zeros(len(state_index))
        for _ in range(400):
            probs = np.bincount(
                sources, transition_probs * probs[targets], len(state_index)
            )
            probs[[state_index[WON], state_index[referrer]]] = 1, 0
        return probs[state_index[START]]

    actual = dict(
        collect_sorted_rows(
            removal_effects(activities(spark, rows)), "referrer", "removal_effect"
        )
    )

    assert actual.keys() == transitions.keys() - {START}
    for referrer in ["site", *rng.sample(sorted(actual), 20)]:
        expected_effect = 1 - compute_conversion_without(
            referrer
        ) / compute_conversion_without(LOST)
        assert actual[referrer] == pytest.approx(expected_effect, abs=1e-11)


@pytest.mark.parametrize("max_hubs", [1, MAX_HUBS])
def test_non_converting_referrer_gets_zero_credit(spark, max_hubs):
    converting_path = [activity(referrer="a"), activity(1, referrer="b", action_code=2)]
    activities_df = activities(
        spark, [*converting_path, activity(user_id=2, referrer="c")]
    )

    assert collect_sorted_rows(removal_effects(activities_df, max_hubs)) == [
        ("a", 1, 0.5),
        ("b", 1, 0.5),
        ("c", 0, 0),
    ]


def test_attribution_is_null_without_purchases(spark):
    assert collect_sorted_rows(removal_effects(activities(spark, [activity()]))) == [
        ("site", None, None)
    ]
