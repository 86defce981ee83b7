"""Test models and estimates against bounds and simple baselines, as results are approximate."""

import numpy as np
import pandas as pd
import pytest

from coverlake import plain_sql
from coverlake.analytics import jobs as analytics
from coverlake.layers import gold
from coverlake.period import AS_OF
from coverlake.quality import profiling
from coverlake.quality import jobs as quality
from tests.comparison import run_sql
from tests.rows import claim, claim_json, load_time, policy, values, write_inputs


@pytest.fixture(scope="module")
def sample_dir(data_dir) -> str:
    """Return the path to a dataset large enough for meaningful holdout metrics."""
    return str(data_dir / "sf0.01")


def run_reference_sql(name: str, input_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(plain_sql.load_statements()[name], input_dir)
    return pd.DataFrame(rows, columns=columns)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def predict_group_mean(
    train_df: pd.DataFrame, df: pd.DataFrame, group_col: str, label_col: str
) -> pd.Series:
    means = train_df.groupby(train_df[group_col].map(repr))[label_col].mean()
    return df[group_col].map(repr).map(means).fillna(train_df[label_col].mean())


@pytest.mark.parametrize(
    "tables",
    [
        {},
        {"raw_policies": [policy()], "raw_claims": [claim()]},
        {
            "raw_policies": [policy(policy_number="P2")],
            "raw_claims": [claim(claim_id="K2")],
        },
    ],
    ids=["no rows", "only held-out rows", "one training row"],
)
def test_models_handle_empty_or_minimal_training_data(spark, tmp_path, tables):
    inputs = write_inputs(tmp_path, tables)
    expected_count = len(tables) // 2
    probabilities = values(
        analytics.claim_propensity_model(spark, inputs), "claim_probability"
    )
    amounts = values(
        analytics.claim_severity_model(spark, inputs), "predicted_incurred"
    )
    assert [0 <= probability <= 1 for probability in probabilities] == [
        True
    ] * expected_count
    assert [0 < amount < np.inf for amount in amounts] == [True] * expected_count
    assert (
        values(analytics.customer_segments(spark, inputs), "segment")
        == [0] * expected_count
    )


def test_pending_claims_are_scored_without_retraining(spark, tmp_path, warehouse):
    costs = {"Glass": "100", "Fire": "10000"}
    training_claims = [
        claim(
            1,
            i,
            claim_id=f"{i}-{claim_type}",
            claim_type=claim_type,
            total_incurred=costs[claim_type],
        )
        for i, claim_type in enumerate([*costs] * 20)
    ]
    pending_claims = [
        (
            "new.json",
            load_time(20),
            line_no,
            claim_json(claim_id=claim_type, claim_type=claim_type),
        )
        for line_no, claim_type in enumerate([*costs, "Unseen"], start=1)
    ]
    for name, raw_claims in (("first", training_claims), ("second", [])):
        inputs = write_inputs(
            tmp_path / name,
            {"raw_claims": raw_claims, "claim_file_lines": pending_claims},
        )
        scores_df = analytics.score_waiting_claims(spark, inputs, warehouse.root)
        predictions = dict(values(scores_df, "claim_id", "predicted_incurred"))
        assert predictions == pytest.approx(
            {"Glass": 100, "Unseen": 1000, "Fire": 10000}, rel=0.02
        )


def test_approximate_cardinality_is_within_tolerance(spark, input_dir):
    estimates_df = quality.approx_column_cardinality(spark, input_dir)
    for table, column, count, estimate in values(estimates_df):
        series = pd.read_parquet(f"{input_dir}/{table}.parquet")[column]
        assert (count, estimate) == (
            series.count(),
            pytest.approx(series.nunique(), rel=0.02, abs=1),
        )

    large_df = spark.range(300_000).selectExpr(
        "id", "'' AS empty", "CAST(NULL AS string) AS absent"
    )
    assert values(profiling.approximate_cardinality(large_df, large_df.columns)) == [
        ("absent", 0, 0),
        ("empty", 300_000, 1),
        ("id", 300_000, pytest.approx(300_000, rel=0.02)),
    ]
