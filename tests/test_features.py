"""Tests for client and purchase features against hand-computed expected values."""

from datetime import datetime

import pytest

from basketlift import Campaign, ColumnNames, Settings
from basketlift.errors import EmptyHistoryError, InputError, MissingColumnsError
from basketlift.operators.audits import audit_receipt_spend
from basketlift.operators.clients import FALLBACK_CUTOFF, client_features, infer_cutoff
from basketlift.operators.purchase_features import (
    purchase_feature_names,
    purchase_features,
)
from basketlift.operators.segments import SEGMENTS
from basketlift.sources import schemas

CUTOFF = datetime(2019, 3, 16)
parse_time = datetime.fromisoformat


def make_purchase_line(
    client_id, transaction_id, timestamp, amount, store="s1", product="p1", quantity=1.0
):
    return (
        client_id,
        transaction_id,
        timestamp and parse_time(timestamp),
        None,
        None,
        None,
        None,
        amount,
        store,
        product,
        quantity,
        None,
        None,
    )


@pytest.fixture
def clients(table):
    return table(
        schemas.CLIENTS,
        ("a", parse_time("2019-01-01 10:00"), parse_time("2019-01-11 09:00"), 30, "F"),
        (
            "b",
            parse_time("2019-03-15 12:00"),
            parse_time("2019-03-16 12:00"),
            None,
            None,
        ),
        ("c", parse_time("2018-03-16"), None, 41, "M"),
        ("d", parse_time("2019-02-01"), parse_time("2019-01-31 23:00"), -7491, "X"),
        ("e", None, None, 1852, "U"),
    )


@pytest.fixture
def products(table):
    schema = "product_id string, level_1 string, is_own_trademark int, is_alcohol int"
    return table(schema, ("p1", "A", 1, 0), ("p2", "A", 0, 1), ("p3", None, 0, 0))


@pytest.fixture
def purchases(table):
    return table(
        schemas.PURCHASES,
        make_purchase_line("a", "t1", "2019-03-15 12:00", 100),
        make_purchase_line(
            "a", "t1", "2019-03-15 12:00", 100, product="p2", quantity=2
        ),
        make_purchase_line("a", "t2", "2019-03-08 00:00:01", 50, store="s2"),
        make_purchase_line(
            "a", "t3", "2019-03-08", 20, product="unknown", quantity=None
        ),
        make_purchase_line("a", "t4", "2019-03-16", 999),
        make_purchase_line(
            "b", "t5", "2018-12-01 08:00", 40, store=None, product="p3", quantity=4
        ),
        make_purchase_line(None, "t6", "2019-03-10", 5),
        make_purchase_line("c", "t7", None, 7),
    )


@pytest.fixture
def tables(table, clients, products, purchases):
    return {
        "clients": clients,
        "products": products,
        "purchases": purchases,
        "uplift_train": table(schemas.UPLIFT_TRAIN, ("a", 1, 1), ("b", None, None)),
        "uplift_test": table(schemas.UPLIFT_TEST, ("a",), ("stranger",)),
    }


def test_inferred_cutoff_is_midnight_after_latest_issue_date(clients):
    assert infer_cutoff(clients) == CUTOFF
    assert infer_cutoff(clients.filter("client_id = 'd'")) == datetime(2019, 2, 2)
    assert infer_cutoff(clients.filter("client_id = 'e'")) == FALLBACK_CUTOFF


def test_client_features(clients):
    assert sorted(client_features(clients, CUTOFF).collect()) == [
        ("a", 30, "F", 73, 63, 1, 9, 0, 1, 0, 0),
        ("b", 35.5, "U", 0, -1, 1, 1, 1, 0, 0, 1),
        ("c", 41, "M", 365, None, 0, None, 0, 0, 1, 0),
        ("d", -7491, "X", 43, 43, 1, -1, 0, 0, 0, 0),
        ("e", 1852, "U", None, None, 0, None, 0, 0, 0, 1),
    ]


def test_extra_client_columns_pass_through_and_all_null_ages_stay_null(clients):
    (row,) = client_features(
        clients.filter("age IS NULL").selectExpr("*", "'x' AS city"), CUTOFF
    ).collect()
    assert (row.city, row.age, row.age_missing) == ("x", None, 1)


def test_client_features_require_client_id(clients):
    with pytest.raises(MissingColumnsError, match="lacks client_id"):
        client_features(clients.drop("client_id"), CUTOFF)


def test_purchase_features(purchases, products):
    client_a, client_b = sorted(
        purchase_features(purchases, products, CUTOFF).collect()
    )
    expected = {
        "client_id": ("a", "b"),
        "rows_cnt": (4, 1),
        "transaction_cnt": (3, 1),
        "unique_product_cnt": (3, 1),
        "unique_store_cnt": (2, 0),
        "active_days": (2, 1),
        "period_days": (7, 0),
        "days_since_last_purchase": (0, 104),
        "total_spent": (270, 40),
        "total_quantity": (4, 4),
        "total_points_spent": (0, 0),
        "avg_spent_per_transaction": (90, 40),
        "category_top1_share": (0.75, None),
        "own_trademark_share": (0.5, 0),
        "alcohol_share": (0.25, 0),
        "spent_last_7d": (250, 0),
        "trx_last_7d": (2, 0),
        "unique_products_last_7d": (2, 0),
        "spend_trend_30_to_90": (1, None),
        "high_value_user": (1, 0),
        "inactive_user": (0, 1),
        "frequent_user": (1, 0),
        "diverse_user": (1, 0),
    }
    assert {name: (client_a[name], client_b[name]) for name in expected} == expected


def test_undefined_features_are_null_and_single_client_is_in_every_segment(
    table, products
):
    zero_sum_lines = [
        make_purchase_line("a", None, "2019-03-01", amount, product=None)
        for amount in (0.1, 0.2, -0.3)
    ]
    purchases = table(
        schemas.PURCHASES,
        *zero_sum_lines,
        make_purchase_line("a", None, "2018-01-01", -5, product=None)
    )
    (row,) = purchase_features(purchases, products, CUTOFF).collect()
    assert [name for name, value in row.asDict().items() if value is None] == [
        "avg_spent_per_transaction",
        "avg_lines_per_transaction",
        "category_top1_share",
        "log_total_spent",
        "spend_trend_30_to_90",
    ]
    assert [row[segment] for segment in SEGMENTS] == [1, 1, 1, 1]


def test_feature_store_has_one_row_per_client_and_split_with_nulls_filled(
    spark, tables
):
    store = Campaign(spark, "unused", given=tables).feature_store()
    rows = {(row.client_id, row.dataset_split): row for row in store.collect()}
    assert len(store.columns) == 52
    assert rows.keys() == {
        ("a", "train"),
        ("b", "train"),
        ("a", "test"),
        ("stranger", "test"),
    }
    assert rows["a", "test"][1:3] == rows["b", "train"][1:3] == (0, 0)
    assert rows["a", "test"][4:] == rows["a", "train"][4:]
    assert rows["stranger", "test"][4:] == (0, "missing", *[0] * 46)


def test_supports_custom_column_names_windows_cutoff_and_product_schema(spark, tables):
    column_names = ColumnNames(client_id="card no.", purchase_sum="amount")
    input_tables = {
        "purchases": column_names.to_own(tables["purchases"]),
        "products": tables["products"].select("product_id"),
    }
    campaign = Campaign(
        spark,
        "unused",
        Settings(column_names, windows=(0, 30), cutoff=parse_time("2019-03-08 12:00")),
        input_tables,
    )
    features = column_names.to_own(campaign.purchase_features())
    assert features.columns == ["card no.", *purchase_feature_names([0, 30])]
    assert "spend_trend_30_to_90" not in features.columns
    client_a = min(features.collect())
    assert (
        client_a.spent_last_0d,
        client_a.trx_last_0d,
        client_a.category_top1_share,
        client_a.alcohol_share,
    ) == (70, 2, None, 0)


def test_raises_when_cutoff_precedes_all_purchases(spark, tables):
    with pytest.raises(EmptyHistoryError, match="2000-01-01"):
        Campaign(
            spark, "unused", Settings(cutoff=datetime(2000, 1, 1)), tables
        ).feature_store()


def test_raises_on_duplicate_product_id(spark, tables, products):
    products_with_duplicate = products.union(products.filter("product_id = 'p2'"))
    with pytest.raises(InputError, match="'p2' 2 times"):
        Campaign(
            spark, "unused", given=tables | {"products": products_with_duplicate}
        ).purchase_features()


def test_receipt_spend_audit(table):
    amounts = [
        ("t1", 10),
        ("t1", 10),
        ("t2", 5),
        ("t2", 7),
        ("t3", None),
        (None, 4),
        (None, 4),
    ]
    lines = table(
        schemas.PURCHASES,
        *(
            make_purchase_line("a", transaction_id, "2019-03-01", amount)
            for transaction_id, amount in amounts
        )
    )
    assert audit_receipt_spend(lines).collect() == [("a", 5, 1, 40, 25, 1.6)]
