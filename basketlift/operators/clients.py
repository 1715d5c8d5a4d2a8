"""Campaign cutoff inference, and client features derived from loyalty card data as of that cutoff."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import flag
from basketlift.functions.dates import wall_clock, elapsed_days
from basketlift.functions.frames import require_columns, unpivot_features
from basketlift.operators.quantiles import exact_quantiles
from basketlift.sources.schemas import CLIENTS

# Campaign cutoff to use when no card has an issue date.
FALLBACK_CUTOFF = datetime(2019, 3, 15)

# Flag column for each one-hot encoded gender code.
GENDER_FLAGS = {
    "gender_is_female": "F",
    "gender_is_male": "M",
    "gender_is_unknown": "U",
}


def infer_cutoff(clients: DataFrame) -> datetime:
    """Infer the campaign cutoff as the midnight after the latest card issue date.

    The cutoff is collected to the driver so that filters on it can be pushed down to the purchase log scan.
    """
    latest_issue_date = clients.agg(F.max("first_issue_date")).first()[0]
    return (
        FALLBACK_CUTOFF
        if latest_issue_date is None
        else datetime.combine(latest_issue_date.date() + timedelta(days=1), time.min)
    )


def with_tenure(clients: DataFrame, cutoff: datetime) -> DataFrame:
    """Add the days since card issue, since first redemption and between the two, plus a redemption flag.

    Redemptions after the cutoff are not masked: they produce negative day counts, and `cutoff_audit` reports them.
    """
    issue_date = F.col("first_issue_date")
    redeem_date = F.col("first_redeem_date")
    return clients.withColumns(
        {
            "days_since_first_issue": elapsed_days(issue_date, wall_clock(cutoff)),
            "days_since_first_redeem": elapsed_days(redeem_date, wall_clock(cutoff)),
            "has_redeem_history": flag(redeem_date.isNotNull()),
            "issue_to_redeem_days": elapsed_days(issue_date, redeem_date),
        }
    )


def with_imputed_age(clients: DataFrame) -> DataFrame:
    """Flag missing ages and impute them with the exact median. Implausible ages are left unchanged."""
    medians = exact_quantiles(unpivot_features(clients, ["age"]), ["feature"], [0.5])
    median = medians[("age",)].values[0] if medians else None
    return clients.withColumns(
        {"age_missing": flag(F.isnull("age")), "age": F.coalesce("age", F.lit(median))}
    )


def with_gender_flags(clients: DataFrame) -> DataFrame:
    """One-hot encode gender, treating null as unknown. Codes outside `GENDER_FLAGS` set no flag."""
    filled_df = clients.fillna({"gender": GENDER_FLAGS["gender_is_unknown"]})
    return filled_df.withColumns(
        {name: flag(F.col("gender") == code) for name, code in GENDER_FLAGS.items()}
    )


def client_features(clients: DataFrame, cutoff: datetime) -> DataFrame:
    """Add tenure, age and gender features and drop the two raw date columns. Other columns pass through."""
    require_columns(clients, CLIENTS.names, "the clients table")
    return (
        clients.transform(with_tenure, cutoff)
        .transform(with_imputed_age)
        .transform(with_gender_flags)
        .drop("first_issue_date", "first_redeem_date")
    )
