"""Test that models outperform baselines on holdout data, are saved, and have no target leakage."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from aerostrata import plain_sql
from aerostrata.learning import predictions, recommendations, segments
from tests.awkward_feeds import generate_dirty_feeds
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    make_booking,
    make_check_in,
    append_raw_files,
    make_payment,
    make_scheduled_flight,
    run_sql,
    update,
    write_bronze,
)

LATE_DAY = "2025-06-01"
LATE_BOOKING_FIELDS = {"d_d": LATE_DAY, "booking_date": "2025-05-01"}
_NOT_CANCELLED_SQL = "status IS DISTINCT FROM 'CANCELLED'"
_FARES_SQL = """
    SELECT booking_id, flight_price_ils::DOUBLE / passenger_count AS fare_ils FROM gold_booking
    WHERE destination IS NOT NULL AND original_currency_type IN ('ILS', 'USD', 'EUR')
        AND flight_price_ils > 0 AND passenger_count > 0"""
# Expected output rows for each model, excluding the score column.
CASES = {
    predictions.no_show_model: f"""
        SELECT booking_id, check_in_date IS NULL AS no_show
        FROM gold_booking JOIN gold_flights USING (flight_id)
        WHERE {_NOT_CANCELLED_SQL} AND departure_date >= '2025-05-01'""",
    predictions.flight_delay_model: f"""
        SELECT flight_id, date_sub('minute', departure_date, new_departure_date) > 15 AS delayed
        FROM gold_flights
        WHERE {_NOT_CANCELLED_SQL} AND delayed IS NOT NULL AND departure_date >= '2025-05-01'""",
    predictions.fare_model: f"{_FARES_SQL} AND booking_date >= '2025-04-15'",
    predictions.flight_demand_forecast: """
        SELECT
            f.flight_id,
            ifnull(sum(passenger_count) FILTER (booking_date <= departure_date - to_days(14)), 0)
                AS early_passengers,
            ifnull(sum(passenger_count), 0) AS final_passengers
        FROM gold_flights f
        LEFT JOIN gold_booking b ON b.flight_id = f.flight_id AND passenger_count > 0
        WHERE departure_date >= '2025-05-01' GROUP BY ALL""",
    segments.customer_segments: """
        SELECT
            user_id,
            max(max(booking_date::DATE)) OVER () - max(booking_date::DATE) AS recency_days,
            count(*) AS bookings,
            ifnull(sum(flight_price_ils) FILTER (flight_price_ils > 0), 0) AS spend_ils
        FROM gold_booking WHERE user_id IS NOT NULL AND booking_date IS NOT NULL
        GROUP BY user_id""",
}


def read_last_run(warehouse_path: str, model_name: str) -> tuple[Path, dict]:
    run_dir = max(Path(warehouse_path, "models", model_name).iterdir())
    assert (run_dir / "model").is_dir()
    return run_dir, json.loads((run_dir / "report.json").read_text())


@pytest.mark.parametrize("model", CASES)
def test_model_scores_every_eligible_row_in_dirty_data(spark, model, awkward_bronze):
    scored_df = model(spark, awkward_bronze)
    *input_cols, score_col = scored_df.columns
    assert_matches_sql(
        scored_df.select(*input_cols),
        plain_sql.inline_dependencies(CASES[model]),
        awkward_bronze,
    )
    assert all(
        0 <= value < float("inf") for (value,) in to_multiset(scored_df, score_col)
    )


@pytest.mark.parametrize("model", CASES)
def test_model_runs_with_single_training_row(spark, model, tmp_path):
    holdout_date = "2025-06-01"
    bronze_path = write_bronze(
        tmp_path,
        raw_flight_booking=[
            make_booking(),
            make_booking(10002, d_d=holdout_date, booking_date="2025-05-01"),
        ],
        raw_payments=[make_payment(), make_payment(10002)],
        raw_flight_schedule=[
            make_scheduled_flight(),
            make_scheduled_flight(departuredate=holdout_date, airline="New"),
        ],
        raw_updates=[update(), update(departure_date=holdout_date)],
    )
    [scored_row] = model(spark, bronze_path).collect()
    assert 0 <= scored_row[-1] < float("inf")


@pytest.mark.parametrize(
    ("model", "name", "least"),
    [
        (predictions.no_show_model, "no_show", 0.64),
        (predictions.flight_delay_model, "flight_delay", 0.63),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(
    spark, large_bronze, large_warehouse, model, name, least
):
    scored_pdf = (
        model(spark, large_bronze, large_warehouse)
        .toDF("id", "hit", "chance")
        .toPandas()
    )
    n_pos = scored_pdf.hit.sum()
    n_neg = (~scored_pdf.hit).sum()
    auc = (scored_pdf.chance.rank()[scored_pdf.hit].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= least and scored_pdf.chance.between(0, 1).all()
    _, report = read_last_run(large_warehouse, name)
    assert (
        report["roc_auc"] == pytest.approx(auc, abs=0.001) and report["iterations"] > 0
    )


def test_holdout_check_ins_do_not_affect_no_show_probabilities(
    spark, awkward_bronze, tmp_path
):
    before = predictions.no_show_model(spark, awkward_bronze).collect()
    feeds = generate_dirty_feeds()
    feeds["raw_check_in"] += [make_check_in(str(row.booking_id)) for row in before]
    after = predictions.no_show_model(spark, write_bronze(tmp_path, **feeds)).collect()
    assert any(row.no_show for row in before) and not any(row.no_show for row in after)
    probabilities = [
        {row.booking_id: row.probability for row in rows} for rows in (before, after)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1])


@pytest.mark.parametrize(
    ("model", "feed", "answer"),
    [
        (
            predictions.fare_model,
            "raw_flight_booking",
            make_booking(10009, **LATE_BOOKING_FIELDS, price="999"),
        ),
        (
            predictions.flight_delay_model,
            "raw_updates",
            update(
                "Delayed",
                "09:00",
                departure_date=LATE_DAY,
                new_departure_date="2025-06-02",
            ),
        ),
        (
            predictions.flight_demand_forecast,
            "raw_flight_booking",
            make_booking(10010, d_d=LATE_DAY, booking_date="2025-05-30"),
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, model, feed, answer
):
    past_delay_fields = {"flight_number": "QV2", "new_departure_date": "2025-03-11"}
    bronze_path = write_bronze(
        tmp_path,
        raw_flight_booking=[
            make_booking(),
            make_booking(10002, price="70"),
            make_booking(10009, **LATE_BOOKING_FIELDS),
        ],
        raw_payments=[make_payment(booking_id) for booking_id in (10001, 10002, 10009)],
        raw_flight_schedule=[
            make_scheduled_flight(),
            make_scheduled_flight(flightnumber="QV2", airline="Other"),
            make_scheduled_flight(departuredate=LATE_DAY),
        ],
        raw_updates=[
            update(),
            update(**past_delay_fields),
            update(departure_date=LATE_DAY),
        ],
    )
    [before] = model(spark, bronze_path).collect()
    [after] = model(spark, append_raw_files(bronze_path, **{feed: [answer]})).collect()
    assert after[-2] != before[-2] and after[-1] == pytest.approx(before[-1])


def test_fare_model_outperforms_median_baseline(spark, large_bronze, large_warehouse):
    fares_pdf = predictions.fare_model(spark, large_bronze, large_warehouse).toPandas()
    training_median_sql = (
        f"SELECT median(fare_ils) FROM ({_FARES_SQL} AND booking_date < '2025-04-15')"
    )
    [(median,)] = run_sql(
        plain_sql.inline_dependencies(training_median_sql), large_bronze
    )[1]
    mae = (fares_pdf.predicted_fare_ils - fares_pdf.fare_ils).abs().mean()
    assert mae <= 0.75 * (median - fares_pdf.fare_ils).abs().mean()
    assert read_last_run(large_warehouse, "fare")[1][
        "mean_absolute_error"
    ] == pytest.approx(mae)


def test_demand_forecast_outperforms_early_bookings_baseline(
    spark, large_bronze, large_warehouse
):
    flights_pdf = predictions.flight_demand_forecast(
        spark, large_bronze, large_warehouse
    ).toPandas()
    median_abs_error = (
        (flights_pdf.forecast - flights_pdf.final_passengers).abs().median()
    )
    assert (
        median_abs_error
        <= 0.7 * (flights_pdf.final_passengers - flights_pdf.early_passengers).median()
    )
    assert (flights_pdf.forecast >= flights_pdf.early_passengers).all()
    assert read_last_run(large_warehouse, "flight_demand")[1]["scored"] == len(
        flights_pdf
    )


def test_segments_explain_most_of_the_variance(spark, large_bronze, large_warehouse):
    customers_pdf = segments.customer_segments(
        spark, large_bronze, large_warehouse
    ).toPandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "bookings", "spend_ils"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(
        customers_pdf.segment
    ).transform("mean")
    assert set(customers_pdf.segment) == set(range(5))
    assert (residuals**2).values.sum() <= 0.4 * (scaled_features**2).values.sum()
    run_dir, _ = read_last_run(large_warehouse, "customer_segments")
    scaler_model, clustering_model = PipelineModel.load(str(run_dir / "model")).stages
    assert list(scaler_model.mean) == pytest.approx(list(log_features.mean()))
    assert len(clustering_model.clusterCenters()) == 5


def count_recommendation_hits(
    spark, bronze_path: str, warehouse_path: str
) -> tuple[int, int]:
    """Check each customer gets unvisited destinations; return model and popularity hit counts."""
    trips_sql = plain_sql.inline_dependencies("""
        SELECT user_id, destination, booking_date FROM gold_booking
        WHERE user_id IS NOT NULL AND booking_date IS NOT NULL
            AND destination NOT IN ('', 'UNKNOWN')
    """)
    train_by_user = defaultdict(set)
    holdout_by_user = defaultdict(set)
    for user_id, destination, booking_date in run_sql(trips_sql, bronze_path)[1]:
        (train_by_user if booking_date < at("2025-04-15") else holdout_by_user)[
            user_id
        ].add(destination)
    customer_counts = Counter(
        destination for visited in train_by_user.values() for destination in visited
    )
    popularity_ranking = sorted(
        customer_counts,
        key=lambda destination: (-customer_counts[destination], destination),
    )
    recs_by_user = defaultdict(list)
    for row in recommendations.destination_recommendations(
        spark, bronze_path, warehouse_path
    ).collect():
        recs_by_user[row.user_id].append(row)

    model_hits = baseline_hits = 0
    for user_id, visited in train_by_user.items():
        candidates = [
            destination
            for destination in popularity_ranking
            if destination not in visited
        ]
        user_recs = recs_by_user.pop(user_id, [])
        recommended = {row.destination for row in user_recs}
        assert (
            sorted(row.place for row in user_recs) == [1, 2, 3, 4, 5][: len(candidates)]
        )
        assert len(recommended) == len(user_recs) and recommended <= set(candidates)
        model_hits += len(recommended & holdout_by_user[user_id])
        baseline_hits += len(set(candidates[:5]) & holdout_by_user[user_id])
    assert not recs_by_user
    _, report = read_last_run(warehouse_path, "destination_recommendations")
    assert report == {"hits": model_hits, "hits_by_popularity": baseline_hits}
    return model_hits, baseline_hits


def test_recommendations_outperform_popularity_baseline(
    spark, large_bronze, large_warehouse
):
    model_hits, baseline_hits = count_recommendation_hits(
        spark, large_bronze, large_warehouse
    )
    assert model_hits >= 1.2 * baseline_hits


def test_recommends_all_unvisited_destinations_when_few_remain(
    spark, awkward_bronze, tmp_path
):
    count_recommendation_hits(spark, awkward_bronze, str(tmp_path))
