"""Test reports against hand-calculated values for a synthetic six-client campaign.

The cutoff is 1 April. Four clients have purchases before it:

    client  arm  target  spent  receipts  products  recency  lines per store
    a       1    1       50     2         2         0        s1: 2, s2: 1
    b       0    0       20     1         1         7        s2: 1, s1: 1
    c       1    0       30     1         1         31       s2: 1
    x       -    -       40     1         0         2        none

Client d (arm 0, target 1) has a single purchase line, exactly at the cutoff. Client e has a null treatment flag,
and f (arm 1, target 1) has no loyalty card record.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from basketlift.operators.sales import MEASURES, sales_uplift
from basketlift.operators.uplift_metrics import find_curve_peak, qini_curve
from basketlift.plans import experiment, feature_reports, features, modelling, ranking
from basketlift.sources import schemas
from tests.odd_tables import FILE_TABLE_SCHEMA, write_table

CUTOFF = datetime(2024, 4, 1)


def make_purchase_line(
    client_id, receipt_id, timestamp, amount, store, product, paid=1
) -> tuple:
    return (
        client_id,
        receipt_id,
        timestamp,
        1.5,
        None,
        -2,
        -3,
        amount,
        store,
        product,
        1,
        paid,
        None,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    issue_date = datetime(2024, 3, 2)
    loyalty_clients = [
        ("a", datetime(2024, 3, 31), CUTOFF, 20, "F"),
        ("b", issue_date, datetime(2024, 3, 1), 30, "M"),
        ("c", issue_date, None, 40, "M"),
        ("d", issue_date, issue_date, None, None),
        ("e", None, issue_date, 90, "F"),
    ]
    purchase_lines = [
        *[make_purchase_line("a", "r1", datetime(2024, 3, 31, 12), 10, "s1", "p1")] * 2,
        make_purchase_line("a", "r2", datetime(2024, 3, 20), 30, "s2", "p2"),
        make_purchase_line("b", "r3", datetime(2024, 3, 25), 10, "s2", "p1"),
        make_purchase_line("b", "r3", datetime(2024, 3, 25), 10, "s1", "p1"),
        make_purchase_line("c", "r4", datetime(2024, 3, 1), 30, "s2", "P1"),
        make_purchase_line("x", "r5", datetime(2024, 3, 30), 40, None, None),
        make_purchase_line(None, "r6", datetime(2024, 3, 30), 99, "s1", "p2"),
        make_purchase_line("d", "r7", CUTOFF, 99, "s1", "p1", paid=4),
        make_purchase_line("a", "r8", datetime(2024, 4, 2), 99, "s1", "p1", paid=9),
        make_purchase_line("e", "r9", None, 99, "s1", "p1"),
    ]
    scores = list(
        zip(
            "abcdf",
            [1, 0, 1, 0, 1],
            [1, 0, 1, 1, 0],
            [0.9, 0.5, 0.5, None, 0.1],
            [1, 1, 2, 1, None],
        )
    )
    csv_body = (
        "1,2024/03/10 2:30:00,NA\n2, 01.02.2024 7:05 ,2024-02-30\n3,09.01.2024 17:00"
    )
    tables = {
        "loyalty_clients": (schemas.CLIENTS, loyalty_clients),
        "products": (
            schemas.PRODUCTS,
            [("p1", "food", *[None] * 7, 1, 0), ("p2", "wine", *[None] * 7, None, 1)],
        ),
        "purchases": (schemas.PURCHASES, purchase_lines),
        "uplift_train": (
            schemas.UPLIFT_TRAIN,
            list(zip("abcdef", [1, 0, 1, 0, None, 1], [1, 0, 0, 1, 1, 1])),
        ),
        "uplift_test": (schemas.UPLIFT_TEST, [("a",), ("x",)]),
        "scored_clients": (
            StructType(
                [*schemas.SCORED_CLIENTS, StructField("rule_score", schemas.NUMBER)]
            ),
            scores,
        ),
        "client_files": (
            FILE_TABLE_SCHEMA,
            [("f", f"{','.join(schemas.CLIENTS.names)}\n{csv_body}")],
        ),
        "purchase_files": (FILE_TABLE_SCHEMA, []),
    }
    path = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in tables.items():
        write_table(path / f"{name}.parquet", schema, rows)
    return str(path)


def assert_rows(actual_df: DataFrame, *expected: tuple) -> None:
    rows = [tuple(row) for row in actual_df.orderBy(*actual_df.columns).collect()]
    assert rows == [
        tuple(pytest.approx(cell) if isinstance(cell, float) else cell for cell in row)
        for row in expected
    ]


def test_uplift_by_segment(spark, folder):
    # The thresholds are 1.25 products, 1.25 receipts, 42.5 spent and 13 days, so c is the only inactive client
    # and a is the only member of the other three segments.
    only_a_rows = [(0, 2, 2, 0.5, 0.5, 0), (1, 1, 0, 1, None, None)]
    assert_rows(
        experiment.uplift_by_segment(spark, folder),
        *(
            (segment, *row)
            for segment in ("diverse_user", "frequent_user", "high_value_user")
            for row in only_a_rows
        ),
        ("inactive_user", 0, 2, 2, 1, 0.5, 0.5),
        ("inactive_user", 1, 1, 0, 0, None, None),
    )


def test_client_in_both_splits_is_counted_twice_in_segments(spark, folder):
    assert_rows(
        feature_reports.segment_counts(spark, folder).filter("segment > 'g'"),
        ("high_value_user", 0, 6),
        ("high_value_user", 1, 2),
        ("inactive_user", 0, 7),
        ("inactive_user", 1, 1),
    )


def test_boundary_value_is_assigned_to_lower_quartile(spark, folder):
    # Spend is 0, 0, 20, 30 and 50, so the quartile boundaries 0, 20 and 30 all coincide with observed values.
    assert_rows(
        experiment.uplift_by_feature_quartile(spark, folder)
        .filter("feature = 'total_spent'")
        .drop("feature"),
        (1, 1, 1, 1, 1, 0),
        (2, 0, 1, None, 0, None),
        (3, 1, 0, 0, None, None),
        (4, 1, 0, 1, None, None),
    )


def test_home_store_breaks_ties_by_smallest_id(spark, folder):
    assert_rows(
        experiment.uplift_by_home_store(spark, folder),
        ("s1", 1, 1, 1, 0, 1),
        ("s2", 1, 0, 0, None, None),
    )


def test_gender_by_treatment_excludes_null_keys(spark, folder):
    assert_rows(
        experiment.gender_by_treatment(spark, folder),
        (0, "M", 1, 1),
        (1, "F", 1, 0.5),
        (1, "M", 1, 0.5),
    )


def test_sales_uplift_is_adjusted_for_pre_period_sales(spark, folder):
    # Amounts paid before the cutoff: 3, 1, 0 (treated) and 2, 0 (control).
    # From the cutoff onwards: 9, 0, 0 and 0, 4. The regression slope is 11.4 / 6.8.
    slope = 57 / 34
    variances = ((9 - 3 * slope) ** 2 + slope**2 - (9 - 4 * slope) ** 2 / 3) / 2, (
        4 + 2 * slope
    ) ** 2 / 2
    assert_rows(
        experiment.sales_uplift(spark, folder)
        .filter("measure = 'total_trn_sum_from_iss'")
        .drop("measure"),
        (
            3,
            2,
            3.0,
            2.0,
            1.0,
            1 - slope / 3,
            (variances[0] / 3 + variances[1] / 2) ** 0.5,
        ),
    )


def test_deciles_break_ties_by_id_and_sort_nulls_last(spark, folder):
    assert_rows(
        ranking.uplift_by_decile(spark, folder),
        (1, 0.9, 1, 0, 1, None, None),
        (3, 0.5, 0, 1, None, 0, None),
        (5, 0.5, 1, 0, 1, None, None),
        (7, 0.1, 1, 0, 0, None, None),
        (9, None, 0, 1, None, 1, None),
    )


def test_ranker_comparison_and_best_contact_share(spark, folder):
    # By score (a, b, c, f, d) the Qini values are 0, 1, 2, 2, 0.5; by rule (c, a, b, d, f) they are 0, 0, 2, 1, 0.5.
    assert_rows(
        ranking.ranker_comparison(spark, folder),
        ("rule_score", 1, 0.65, 0.24, 0.41, 0),
        ("score", 1, 1.05, 0.24, 0.81, 0),
    )
    assert_rows(ranking.best_contact_share(spark, folder), ("c", 3, 0.6, 0.5, 2, 0.5))


def test_ranking_quality_by_gender(spark, folder):
    assert_rows(
        ranking.ranking_quality_by_gender(spark, folder),
        ("F", 1, 1, 0),
        ("M", 2, 0, 0.25),
        ("U", 1, -1, 0),
        ("missing", 1, 0, 0),
    )


def test_train_test_balance(spark, folder):
    # Spend is 50, 20, 30, 0, 0, 0 in train and 50, 40 in test.
    assert_rows(
        feature_reports.train_test_balance(spark, folder).filter(
            "feature IN ('total_spent', 'total_trn_sum_from_red')"
        ),
        (
            "total_spent",
            50 / 3,
            45.0,
            (45 - 50 / 3) / ((50 + 1280 / 3) / 2) ** 0.5,
            True,
        ),
        ("total_trn_sum_from_red", 0, 0, 0, False),
    )


def test_top_missing_features(spark, folder):
    # Of eight rows, three have no purchase history, and c and x have no known category.
    # Clients c, e, f and x are missing the issue date, the redeem date or both.
    assert_rows(
        feature_reports.top_missing_features(spark, folder).filter("position <= 4"),
        (1, "category_top1_share", 5, 0.625),
        (2, "issue_to_redeem_days", 4, 0.5),
        (3, "active_days", 3, 0.375),
        (4, "alcohol_share", 3, 0.375),
    )


def test_enriched_lines_keep_duplicates_null_clients_and_unmatched_products(
    spark, folder
):
    enriched = features.enriched_purchase_lines(spark, folder)
    assert_rows(
        enriched.select("client_id", *enriched.columns[13:]),
        (None, "wine", None, 1, date(2024, 3, 30), 2, 1.5, -5),
        *[("a", "food", 1, 0, date(2024, 3, 31), 0, 1.5, -5)] * 2,
        ("a", "wine", None, 1, date(2024, 3, 20), 12, 1.5, -5),
        *[("b", "food", 1, 0, date(2024, 3, 25), 7, 1.5, -5)] * 2,
        ("c", None, None, None, date(2024, 3, 1), 31, 1.5, -5),
        ("x", None, None, None, date(2024, 3, 30), 2, 1.5, -5),
    )


def test_snapshot_excludes_lines_at_as_of_timestamp(spark, folder):
    snapshot = features.feature_backfill(spark, folder).filter(
        "as_of = TIMESTAMP_NTZ '2024-03-25 00:00:00'"
    )
    assert_rows(
        snapshot.drop("as_of"),
        ("a", 30, 1, 1, 5, 30, 30, 1),
        ("c", 30, 1, 1, 24, 30, 30, 1),
    )


def test_string_mode_breaks_ties_by_smallest_value(spark, folder):
    # After imputing the median of 35, the ages are 20, 30, 35, 40 and 90.
    assert_rows(
        feature_reports.client_feature_summary(spark, folder).filter(
            "feature IN ('age', 'client_id', 'gender')"
        ),
        ("age", 5, None, None, None, 43.0, 745**0.5, 20, 30, 35, 40, 90),
        ("client_id", 5, 5, "a", 1, *[None] * 7),
        ("gender", 5, 3, "F", 2, *[None] * 7),
    )


def test_imputer_statistics_are_computed_per_arm(spark, folder):
    assert_rows(
        modelling.imputer_statistics(spark, folder).filter(
            "feature IN ('gender', 'total_spent')"
        ),
        (0, "gender", 0, None, "M"),
        (0, "total_spent", 1, 20, None),
        (1, "gender", 1, None, "F"),
        (1, "total_spent", 1, 40, None),
    )


def test_empty_input_returns_null_effects_and_no_peak(table):
    uplift_df = sales_uplift(
        table(schemas.UPLIFT_TRAIN), table(schemas.PURCHASES), CUTOFF
    )
    assert_rows(
        uplift_df, *((measure, 0, 0, *[None] * 5) for measure in sorted(MEASURES))
    )
    assert_rows(find_curve_peak(qini_curve(table(schemas.SCORED_CLIENTS))))


def test_non_increasing_curve_peaks_at_first_client(table):
    scored = table(
        schemas.SCORED_CLIENTS, ("b", 0, 1, None), ("a", 0, 1, None), ("c", 1, 0, None)
    )
    assert_rows(find_curve_peak(qini_curve(scored)), ("a", 1, 1 / 3, None, 0, -1))
