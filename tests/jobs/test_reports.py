import pytest

from clickmill.functions.buckets import to_millis
from clickmill.jobs import reports
from clickmill.settings import Settings
from tests.support import line, write_lines

HOUR_START = to_millis("2017-01-17T01:00")
LABEL = 1484614793673
# View, cart-add and purchase counts for one hour, by product and referrer.
EXPECTED_REPORT = [
    (1001, "bing", LABEL, 40, 9, 25),
    (1001, "site", LABEL, 295, 91, 126),
    (1002, "facebook", LABEL, 48, 16, 18),
    (1002, "yahoo", LABEL, 41, 11, 15),
]


@pytest.mark.parametrize(
    "job", [reports.hourly_report, reports.watched_products_report]
)
def test_report_aggregates_activities_into_sorted_rows(spark, landing, caplog, job):
    lines = [
        line(
            time_stamp=HOUR_START + n * 7001,
            product_id=product,
            referrer=referrer,
            action_code=code,
        )
        for product, referrer, _, views, carts, purchases in reversed(EXPECTED_REPORT)
        for n, code in enumerate(
            [0] * (views - carts - purchases) + [1] * carts + [2] * purchases
        )
    ]
    write_lines(landing / "clicks.jsonl", "", *lines, "{}")

    report_df = job(spark, Settings(landing_path=str(landing / "clicks.jsonl")))

    assert report_df.collect() == EXPECTED_REPORT
    assert "rejected 2 invalid records: {'empty': 1, 'missing_field': 1}" in caplog.text


@pytest.mark.parametrize("products", [(), (2**40,), (7, 2**40)])
def test_report_filters_to_configured_watched_products(spark, landing, products):
    write_lines(
        landing / "clicks.jsonl", *(line(product_id=n) for n in (7, 1001, 2**40))
    )
    settings = Settings(landing_path=str(landing), watched_products=products)

    report_df = reports.watched_products_report(spark, settings)

    assert tuple(row.product_id for row in report_df.collect()) == products
