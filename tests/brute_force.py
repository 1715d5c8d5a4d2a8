"""Brute-force reference implementations of the model and metrics, used to verify the distributed ones."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd

NON_FEATURE_COLUMNS = ["client_id", "treatment_flg", "target", "dataset_split"]


def is_held_out(client_id: str) -> bool:
    return zlib.crc32(client_id.encode()) % 5 == 0


def build_design_matrix(
    df: pd.DataFrame, terms: pd.Index | None = None
) -> pd.DataFrame:
    """Build a matrix of numeric features, one-hot encoded categories and an intercept, aligned to `terms` if given."""
    matrix = pd.get_dummies(
        df.drop(columns=NON_FEATURE_COLUMNS, errors="ignore"), prefix_sep="="
    ).assign(intercept=1)
    return (
        matrix if terms is None else matrix.reindex(columns=terms, fill_value=0)
    ).astype(float)


def probability(df: pd.DataFrame, coefficients: pd.Series) -> pd.Series:
    return np.exp(
        -np.logaddexp(0, -(build_design_matrix(df, coefficients.index) @ coefficients))
    )


def penalised_log_loss(
    df: pd.DataFrame, coefficients: pd.Series, c: float = 1.0, outcome: str = "target"
) -> float:
    z = build_design_matrix(df, coefficients.index) @ coefficients
    return (np.logaddexp(0, z) - df[outcome] * z).sum() + (
        coefficients.drop("intercept") ** 2
    ).sum() / (2 * c)


def fit_logistic_regression(
    df: pd.DataFrame, c: float = 1.0, outcome: str = "target"
) -> pd.Series:
    """Fit L2-regularised logistic regression on the full matrix by iteratively reweighted least squares (step 0.5)."""
    matrix = build_design_matrix(df)
    scale = matrix.abs().max().clip(lower=1).to_numpy()
    x = matrix.to_numpy() / scale
    y = df[outcome].to_numpy()
    ridge = np.diag((matrix.columns != "intercept") / scale / np.sqrt(c))
    beta = np.zeros(x.shape[1])
    for _ in range(80):
        p = np.exp(-np.logaddexp(0, -x @ beta))
        sqrt_weight = np.sqrt(np.maximum(p * (1 - p), 1e-20))
        system = np.vstack([x * sqrt_weight[:, None], ridge])
        beta += (
            np.linalg.lstsq(
                system, np.concatenate([(y - p) / sqrt_weight, -ridge @ beta])
            )[0]
            / 2
        )
    return pd.Series(beta / scale, index=matrix.columns)


def uplift_scores(train: pd.DataFrame, clients: pd.DataFrame) -> pd.Series:
    """Return exact two-model (T-learner) uplift scores, indexed by client id."""
    treated, control = (
        probability(clients, fit_logistic_regression(train[train.treatment_flg == arm]))
        for arm in (1, 0)
    )
    return (treated - control).set_axis(clients.client_id).sort_index()


def ranking_quality(scored_df: pd.DataFrame, score_col: str) -> tuple[float, float]:
    """Compute uplift at 30% and the area under the Qini curve by iterating over clients in rank order."""
    ranking = sorted(
        zip(
            -scored_df[score_col],
            scored_df.client_id,
            scored_df.treatment_flg,
            scored_df.target,
        )
    )
    counts = [0, 0]
    positives = [0, 0]
    qini_curve = []
    uplift = None
    for rank, (_, _, arm, outcome) in enumerate(ranking, start=1):
        counts[arm] += 1
        positives[arm] += outcome
        qini_curve.append(
            positives[1] - positives[0] * counts[1] / counts[0] if counts[0] else 0
        )
        if rank == max(1, int(len(ranking) * 0.3)):
            uplift = positives[1] / max(counts[1], 1) - positives[0] / max(counts[0], 1)
    return uplift, np.trapezoid(qini_curve, dx=1 / len(qini_curve))
