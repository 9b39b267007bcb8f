"""Tests that evaluate the models on held-out data or synthetic data with known ground truth."""

import random

import numpy as np
import pandas as pd
import pytest

from leadline.functions.times import HOUR_MS, WEEK_MS, epoch_ms
from leadline.models.forecast import forecast_hourly
from leadline.models.repeats import build_repeat_examples
from leadline.models.subjects import (
    OVERSAMPLING_DIMS,
    SUBSPACE_ITERATIONS,
    train_topic_model,
)
from leadline.operators.leads import quote_records
from leadline.plans import predictions
from leadline.plans.inputs_sql import LEADS_CTE, QUOTES_CTE
from leadline.session import checkpoint
from tests.logs import START_MS, append_log_file, quote, rows, run_sql

LAST_WEEK_MS = epoch_ms("2024-01-22")


def compute_roc_auc(labels, scores):
    num_positives = labels.sum()
    concordant_pairs = (
        scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    )
    return concordant_pairs / (num_positives * (len(labels) - num_positives))


def test_example_is_labeled_repeated_if_next_quote_is_within_hold_period(
    spark, tmp_path
):
    times_by_user = {
        "alone": [0],
        "at_once": [0, 0],
        "just": [0, 50, 900],
        "late": [0, 50.001, 51],
    }
    log = append_log_file(
        tmp_path,
        [quote(ts, user) for user, times in times_by_user.items() for ts in times],
    )
    assert rows(
        build_repeat_examples(quote_records(log.read(spark))), "user_id", "repeated"
    ) == [
        ("alone", False),
        ("at_once", True),
        ("just", True),
        ("late", False),
    ]


def test_repeat_model_meets_auc_threshold_and_beats_constant_baseline(
    spark, larger_sample_dir
):
    sql = f"""WITH {QUOTES_CTE}
        SELECT user_id, quotes_number, ts_ms >= {LAST_WEEK_MS} AS held_out,
            coalesce(lead(ts_ms) OVER in_order - ts_ms <= 50000, false) AS truth
        FROM quotes WHERE user_id IS NOT NULL
        WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_ms, seq)
        QUALIFY row_number() OVER in_order = 1"""
    examples = run_sql(sql, larger_sample_dir).to_pandas()
    scored = (
        predictions.repeat_quote_model(spark, larger_sample_dir)
        .toPandas()
        .merge(examples)
    )

    assert sorted(scored.user_id) == sorted(examples.user_id[examples.held_out])
    assert (scored.repeated == scored.truth).all() and scored.probability.between(
        0, 1
    ).all()
    baseline_auc = compute_roc_auc(scored.truth, -scored.quotes_number)
    assert compute_roc_auc(scored.truth, scored.probability) >= baseline_auc - 0.03
    base_rate = examples.truth[~examples.held_out].mean()
    assert np.mean((scored.probability - scored.truth) ** 2) < np.mean(
        (base_rate - scored.truth) ** 2
    )


def test_forecast_beats_seasonal_naive_baseline(spark, larger_sample_dir):
    sql = (
        f"WITH {LEADS_CTE} SELECT ts_ms // {HOUR_MS} * {HOUR_MS} AS hour_ms FROM leads"
    )
    true_counts = run_sql(sql, larger_sample_dir).to_pandas().hour_ms.value_counts()
    hours = np.arange(LAST_WEEK_MS, LAST_WEEK_MS + WEEK_MS, HOUR_MS)
    this_week, last_week = (
        true_counts.reindex(hours - lag_ms, fill_value=0).to_numpy()
        for lag_ms in (0, WEEK_MS)
    )

    hour_ms, leads, forecast = zip(
        *rows(predictions.lead_volume_forecast(spark, larger_sample_dir))
    )
    assert (
        list(hour_ms) == list(hours)
        and list(leads) == list(this_week)
        and min(forecast) >= 0
    )
    assert (
        np.abs(forecast - this_week).sum() <= 0.9 * np.abs(last_week - this_week).sum()
    )


def test_forecast_ignores_outliers_and_future_data(spark):
    baseline = [
        (1000 + 100 * (hour % 24)) * (1 if hour // 24 % 7 < 5 else 2)
        for hour in range(504)
    ]
    observed = [*baseline[:400], 90_000, *baseline[401:], *[7] * 168]
    counts_df = spark.createDataFrame(
        [(START_MS + hour * HOUR_MS, count) for hour, count in enumerate(observed)],
        "hour_ms BIGINT, calls BIGINT",
    )
    actual = rows(forecast_hourly(counts_df, "calls", START_MS + 3 * WEEK_MS))
    assert [forecast for _, _, forecast in actual] == pytest.approx(
        baseline[:168], rel=0.01
    )


def test_bots_score_high_and_humans_score_low(spark, tmp_path):
    rng = random.Random(1)
    times_by_user = {
        "volleys": [
            day * 86_400 + rng.uniform(0, 200) for day in range(3) for _ in range(20)
        ],
        "clockwork": [600 * i + rng.uniform(0, 2) for i in range(40)],
        "sleepless": [rng.uniform(0, 86_400 * 9) for _ in range(200)],
        "regular_customer": [
            day * 86_400 + rng.uniform(9, 17) * 3600 for day in range(28)
        ],
        "impatient": [0, 4, 15],
        "once": [0],
    }
    records = [
        quote(ts, user, key=f"{user}{ts}")
        for user, times in times_by_user.items()
        for ts in times
    ]
    records += [quote(second, "redelivered", key="same") for second in range(40)]
    append_log_file(tmp_path / "quotes_created.parquet", [*records, quote(0, None)])

    scored = (
        predictions.scripted_user_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("user_id")
    )
    assert set(scored.index) == {*times_by_user, "redelivered"}
    assert set(scored.index[scored.scripted]) == {"volleys", "clockwork", "sleepless"}
    assert (
        scored.score[scored.scripted].min() > 0.9
        and scored.score[~scored.scripted].max() < 0.2
    )


def test_topic_model_recovers_known_topics_despite_common_words_and_footer(spark):
    rng = random.Random(2)

    def generate_line(topic):
        word_ids = rng.choices(range(40), [1 / (rank + 2) for rank in range(40)], k=4)
        words = [f"subject{topic}_{n}" for n in word_ids]
        words += ["everywhere", *(f"filler{rng.randrange(300)}" for _ in range(3))]
        words += [f"rare{rng.randrange(10**9)}" for _ in range(2)]
        footer = ["posted", "through", "example", "mailer"] * (rng.random() < 0.15)
        return topic, rng.sample(words, len(words)) + footer

    def create_lines_df(lines):
        return checkpoint(
            spark.createDataFrame(lines, "planted INT, words ARRAY<STRING>")
        )

    model = train_topic_model(
        create_lines_df(
            [generate_line(n % 5) for n in range(12_000)] + [(0, None), (0, [])]
        ),
        5,
    )
    assert len(model.vocabulary) > 22_000
    held_out = [generate_line(n % 5) for n in range(500)] + [
        (-1, None),
        (-1, []),
        (-1, ["unheard"]),
    ]
    assignments = model.assign(create_lines_df(held_out)).toPandas()

    assert (
        assignments.subject.notna().all()
        and assignments.confidence[assignments.planted < 0].max() < 0.3
    )
    confusion = pd.crosstab(assignments.planted, assignments.subject).drop(-1)
    assert (
        confusion.idxmax(axis=1).nunique() == 5 and confusion.max(axis=1).sum() >= 490
    )
    assert all(
        len({word[:8] for word in label.split()}) == 1 for label in model.labels()
    )


@pytest.mark.parametrize("large_vocabulary, small_vocabulary", [(60, 40), (300, 100)])
def test_topic_model_recovers_small_topics_alongside_dominant_topic(
    spark, large_vocabulary, small_vocabulary
):
    rng = random.Random(3)

    def generate_line(topic):
        word_ids = rng.sample(range(small_vocabulary if topic else large_vocabulary), 5)
        return topic, [
            *(f"subject{topic}_{n}" for n in word_ids),
            f"filler{rng.randrange(2000)}",
        ]

    labeled_lines = [generate_line(1 + n % 11 if n % 3 else 0) for n in range(12_000)]
    lines_df = checkpoint(
        spark.createDataFrame(labeled_lines, "planted INT, words ARRAY<STRING>")
    )
    assignments = train_topic_model(lines_df, 12).assign(lines_df).toPandas()

    confusion = pd.crosstab(assignments.planted, assignments.subject)
    assert confusion.max().sum() >= 0.98 * len(labeled_lines)
    assert confusion.idxmax(axis=1).nunique() == 12


def test_all_sample_lines_are_assigned_and_topics_are_balanced(
    spark, larger_sample_dir
):
    assignments = predictions.line_subjects(spark, larger_sample_dir).toPandas()
    expected_seqs = run_sql("SELECT seq FROM text_lines", larger_sample_dir)[
        "seq"
    ].to_pylist()
    assert (
        sorted(assignments.seq) == sorted(expected_seqs)
        and assignments.subject.notna().all()
    )
    topic_shares = assignments.subject.value_counts(normalize=True)
    assert len(topic_shares) == 12 and topic_shares.between(0.04, 0.15).all()


def test_topic_training_limits_bytes_collected_to_driver(spark, monkeypatch):
    words_expr = "transform(sequence(1, 6), n -> concat('madeup', pmod(hash(id, n), 500))) AS words"
    lines_df = checkpoint(spark.range(3_000).selectExpr(words_expr))
    collected_bytes = []
    to_arrow = type(lines_df).toArrow

    def to_arrow_spy(df):
        table = to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(lines_df), "toArrow", to_arrow_spy)
    model = train_topic_model(lines_df, 12, passes=1)
    num_cells = len(model.vocabulary) * (
        1 + SUBSPACE_ITERATIONS * (12 + OVERSAMPLING_DIMS) + 2 * 12
    )
    assert 0 < sum(collected_bytes) < 9 * num_cells
