"""Test model accuracy on holdout data and approximate aggregates against exact results."""

import math
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import SparkSession

from millrace import plain_sql
from millrace.catalog import QUERIES
from millrace.models import (
    anomalies,
    forecasts,
    order_hours,
    process_text,
    rework,
    routings,
    shipments,
    standards,
)
from millrace.plans import sketches
from millrace.sources.schemas import (
    LABOR,
    OVS_ORDERS,
    PURCHASE_HISTORY,
    ROUTING,
    SALES_ORDERS,
)
from millrace.sources.store import Store
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    connect_duckdb,
    extract,
    frame,
    collect_tuples,
)


@dataclass
class ExtractDataset:
    """A directory of extracts. The "awkward" dataset is noise, so models cannot learn from it."""

    spark: SparkSession
    folder: str
    is_learnable: bool

    def run(self, name):
        return QUERIES[name](self.spark, self.folder).toArrow()

    def exact(self, sql):
        return connect_duckdb(self.folder).sql(plain_sql.expand(sql)).to_arrow_table()


@pytest.fixture(params=["sample", "awkward"])
def data(request, spark, awkward_dir):
    return (
        ExtractDataset(spark, get_data_dir("sf0.1"), True)
        if request.param == "sample"
        else ExtractDataset(spark, awkward_dir, False)
    )


def test_price_forecast_outperforms_recent_mean(data):
    result = data.run("price_forecast")
    expected = data.exact(
        """SELECT material, count(*) FILTER (NOT newest)::INT AS history_periods,
                  max(level) FILTER (newest) AS actual_price,
                  list_avg((list(level ORDER BY from_oldest DESC) FILTER (NOT newest))[:5]) AS baseline
           FROM (SELECT *, from_oldest = max(from_oldest) OVER () AS newest FROM @price_levels)
           WHERE material <> '#' GROUP BY material HAVING history_periods > 0"""
    )
    assert_rows_equal(
        result.drop_columns("forecast_price"),
        collect_tuples(expected.drop_columns("baseline")),
    )
    merged_pdf = result.to_pandas().merge(
        expected.select(["material", "baseline"]).to_pandas()
    )
    assert np.isfinite(np.log(merged_pdf.forecast_price)).all()
    errors = (
        np.log(
            merged_pdf[["forecast_price", "baseline"]].div(
                merged_pdf.actual_price, axis=0
            )
        )
        .abs()
        .mean()
    )
    if data.is_learnable:
        assert errors.forecast_price <= 0.8 * errors.baseline


def test_price_forecast_follows_trend_despite_outlier_and_ignores_holdout_price(spark):
    period_keys = [
        f"{quarter:02d}{year}" for year in (2022, 2023) for quarter in (1, 2, 3, 4)
    ]
    price_texts = ["$1", "$2", "$4", "$8", "$16", "$32", "$6,400", "$7"]
    history_df = extract(
        spark, PURCHASE_HISTORY, "period_key price_text", zip(period_keys, price_texts)
    )
    assert_rows_equal(forecasts.price_forecast(history_df), [("M", 7, 128, 7)])


def test_load_forecast_outperforms_monthly_mean(data):
    result = data.run("work_center_load_forecast")
    expected = data.exact(
        """WITH monthly AS (SELECT *, max(month_start) OVER () - INTERVAL 2 MONTH AS cut FROM @monthly_hours)
           SELECT work_center, month_start, coalesce(worked, 0), baseline
           FROM (SELECT work_center, (cut + to_months(unnest([0, 1, 2])))::DATE AS month_start, avg(worked) AS baseline
                 FROM monthly WHERE monthly.month_start < cut GROUP BY work_center, cut)
           LEFT JOIN monthly USING (work_center, month_start)"""
    )
    assert_rows_equal(result.drop_columns("forecast_hours"), collect_tuples(expected))
    result_pdf = result.to_pandas()
    assert (result_pdf.forecast_hours >= 0).all()
    errors = (
        result_pdf[["forecast_hours", "baseline_hours"]]
        .sub(result_pdf.actual_hours, axis=0)
        .abs()
        .sum()
    )
    if data.is_learnable:
        assert errors.forecast_hours <= 0.85 * errors.baseline_hours


def test_load_forecast_captures_seasonality_and_ignores_holdout_months(spark):
    history = [
        (datetime(year, month, 9), month)
        for year in (2021, 2022)
        for month in range(1, 13)
    ]
    labor_df = extract(
        spark, LABOR, "end_ts hours_worked", [*history, (datetime(2023, 3, 9), 500)]
    )
    expected = [
        ("A", date(2023, month, 1), 500 * (month == 3), 6.5, month)
        for month in (1, 2, 3)
    ]
    assert_rows_equal(forecasts.work_center_load_forecast(labor_df), expected)


def test_order_hours_model_outperforms_material_mean(data):
    result = data.run("order_hours_model")
    expected = data.exact("""SELECT material, order_id, quantity, worked,
                  coalesce(avg(worked) FILTER (NOT is_test) OVER (PARTITION BY material),
                           avg(worked) FILTER (NOT is_test) OVER ()) AS baseline
           FROM (SELECT *, start_ts > max(start_ts) OVER () - INTERVAL 210 DAY AS is_test
                 FROM @work_orders WHERE worked > 0 AND quantity > 0)
           QUALIFY is_test""")
    assert_rows_equal(
        result.drop_columns("predicted_hours"),
        collect_tuples(expected.drop_columns("baseline")),
    )
    pdf = result.to_pandas().merge(expected.to_pandas())
    assert np.isfinite(np.log(pdf.predicted_hours)).all()
    if data.is_learnable:
        assert (pdf.predicted_hours - pdf.worked).abs().mean() <= 0.8 * (
            pdf.baseline - pdf.worked
        ).abs().mean()


def test_saved_hours_model_scores_unseen_materials_and_excludes_test_order_from_training(
    spark, store
):
    bookings = [
        ("1", "2021-01-01", 1, 2),
        ("2", "2021-01-02", 4, 8),
        ("3", "2023-01-01", 10, 999),
    ]
    labor_df = extract(
        spark, LABOR, "order_id end_ts operation_qty hours_worked", bookings
    )
    routing_df = extract(spark, ROUTING)
    assert_rows_equal(
        order_hours.order_hours_model(labor_df, routing_df, store),
        [("M", "3", 10, 999, 20)],
    )
    quote_df = frame(spark, "material string, quantity double", [("unknown", 3.0)])
    assert_rows_equal(
        order_hours.predict_order_hours(
            quote_df, routing_df, Store(spark, store.root.path)
        ),
        [("unknown", 3, 6)],
    )


def test_rework_risk_outperforms_plant_rate(data):
    result = data.run("ovs_rework_risk")
    lines_sql = r"""(SELECT material, trunc(operation::DOUBLE)::BIGINT AS step,
                        coalesce(contains(operation_desc, 'QN'), false) AS rework,
                        right(fiscal_period, 4) = max(right(fiscal_period, 4)) OVER () AS held_out
                 FROM ovs_orders WHERE regexp_full_match(fiscal_period, 'Period \d\d \d{4}') AND material <> '#'
                                   AND regexp_full_match(operation, '\d{1,9}(\.\d+)?'))"""
    expected = data.exact(
        f"SELECT material, step, count(*), count(*) FILTER (rework) FROM {lines_sql} WHERE held_out GROUP BY ALL"
    )
    assert_rows_equal(result.drop_columns("risk"), collect_tuples(expected))
    [(plant_rate,)] = collect_tuples(
        data.exact(f"SELECT avg(rework::INT) FROM {lines_sql} WHERE NOT held_out")
    )
    pdf = result.to_pandas()

    def squared_error(risk):
        return (
            pdf.rework_lines * (1 - risk) ** 2
            + (pdf.line_count - pdf.rework_lines) * risk**2
        ).sum()

    assert pdf.risk.between(0, 1).all()
    if data.is_learnable:
        assert squared_error(pdf.risk) <= 0.98 * squared_error(plant_rate)


def test_rework_risk_ignores_holdout_year(spark):
    order_lines = [
        ("Period 01 2022", "10", None),
        ("Period 01 2023", "10", "QN"),
        ("Period 01 2023", "20", "QN"),
    ]
    risk_df = rework.ovs_rework_risk(
        extract(
            spark, OVS_ORDERS, "fiscal_period operation operation_desc", order_lines
        ),
        extract(spark, ROUTING),
    )
    assert_rows_equal(risk_df, [("M", 10, 1, 1, 0), ("M", 20, 1, 1, 0)])


def test_material_families_are_compact_and_assigned_by_nearest_centroid(data):
    result = (
        data.run("material_families").to_pandas().set_index("material").sort_index()
    )
    steps = data.exact(r"""SELECT material, std_text_key[:2] AS process FROM routing
            WHERE material <> '#' AND regexp_matches(std_text_key, '^\d\d-')""")
    counts = (
        steps.to_pandas()
        .value_counts()
        .unstack(fill_value=0)
        .sort_index()
        .sort_index(axis=1)
    )
    assert result.routing_rows.tolist() == counts.sum(axis=1).tolist()
    assert result.main_process.tolist() == counts.idxmax(axis=1).tolist()
    process_shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = process_shares.groupby(result.family).mean()
    assert centroids.index.tolist() == list(range(8))
    distances = np.linalg.norm(
        process_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.family]
    )
    assert (distances.argmin(axis=1) == result.family).mean() >= 0.98
    if data.is_learnable:
        assert (result.distance**2).sum() <= 0.5 * (
            (process_shares - process_shares.mean()) ** 2
        ).to_numpy().sum()


@pytest.mark.parametrize("mixes", [3, 8, 9])
def test_family_count_matches_distinct_process_mixes_up_to_cluster_limit(spark, mixes):
    steps = [
        (f"M{process}-{i}", f"{10 + process}-1")
        for process in range(mixes)
        for i in range(1 + 30 * (process == 0))
    ]
    families_pdf = routings.material_families(
        extract(spark, ROUTING, "material std_text_key", steps)
    ).toPandas()
    assert families_pdf.family.nunique() == min(mixes, 8)
    assert (families_pdf.groupby("main_process").family.nunique() == 1).all()


def test_routing_donors_approximate_best_jaccard_match_among_built_materials(data):
    routing_keys = data.exact(
        """SELECT material, list(DISTINCT std_text_key), material IN (SELECT material FROM labor)
           FROM routing WHERE material <> '#' AND std_text_key <> '#' GROUP BY material"""
    )
    profiles = {
        material: set(keys) for material, keys, _ in collect_tuples(routing_keys)
    }
    built_profiles = {
        material: set(keys)
        for material, keys, is_built in collect_tuples(routing_keys)
        if is_built
    }
    result = collect_tuples(data.run("similar_routing_donor"))
    assert sorted(row[0] for row in result) == sorted(
        profiles.keys() - built_profiles.keys()
    )
    within_tolerance = []
    for material, key_count, donor, similarity in result:
        profile = profiles[material]
        scores = {
            candidate: len(profile & keys) / len(profile | keys)
            for candidate, keys in built_profiles.items()
            if not profile.isdisjoint(keys)
        }
        best_score = max(scores.values(), default=0)
        assert key_count == len(profile)
        assert similarity == scores.get(donor) and (donor is None or similarity >= 0.3)
        within_tolerance += [(similarity or 0) >= best_score - 0.1] * (
            best_score >= 0.4
        )
    assert sum(within_tolerance) >= int(0.95 * len(within_tolerance))


def test_process_imputation_meets_accuracy_threshold(data):
    result = data.run("text_key_imputation")
    expected = data.exact(
        r"""SELECT row_seq, nullif(regexp_extract(std_text_key, '^(\d\d)-', 1), '') AS known
            FROM labor WHERE end_ts IS NOT NULL AND operation_text IS NOT NULL
            QUALIFY known IS NULL OR end_ts > max(end_ts) OVER () - INTERVAL 210 DAY"""
    )
    assert_rows_equal(
        result.drop_columns("predicted_process"), collect_tuples(expected)
    )
    assert result["predicted_process"].null_count == 0
    labeled_pdf = result.to_pandas().dropna()
    if data.is_learnable:
        assert (
            labeled_pdf.known_process == labeled_pdf.predicted_process
        ).mean() >= 0.75


def test_process_imputation_is_case_insensitive_and_assigns_training_labels_to_unusual_text(
    spark, tmp_path
):
    train_rows = [("2021-01-01", "Mill hub", "11-1")] * 2 + [
        ("2021-01-01", "Weld hub", "14-1")
    ]
    test_rows = [
        ("2023-01-01", text, "99-1")
        for text in ("WELD rail", "weld RAIL", "", "検査 🔧", "x " * 9000 + "weld")
    ]
    labor_df = extract(
        spark, LABOR, "end_ts operation_text std_text_key", [*train_rows, *test_rows]
    )
    imputed_df = process_text.text_key_imputation(labor_df, str(tmp_path / "model"))
    predicted = imputed_df.orderBy("row_seq").toPandas().predicted_process
    assert predicted[[0, 1, 4]].tolist() == ["14"] * 3
    assert set(predicted) <= {"11", "14"}


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    monday = datetime(2023, 1, 2, 10)
    normal_rows = [
        (monday + timedelta(weeks=n), 1 + n % 9, 1 + n % 9, 40 * (1 + n % 9), 0)
        for n in range(80)
    ]
    anomalous_rows = [
        (monday, 1, 9, 360, 0),
        (monday, 4, 4, 1600, 0),
        (monday - timedelta(hours=31), 4, 4, 160, 0),
    ]
    columns = "end_ts operation_qty hours_worked labor_cost overhead_cost"
    labor_df = extract(
        spark, LABOR, columns, [*anomalous_rows, *normal_rows, (None,) * 5]
    )
    scores_df = anomalies.booking_anomaly_scores(
        labor_df, extract(spark, ROUTING, "setup labor_run", [(0, 1)] * 2)
    )
    assert scores_df.where("anomaly_score >= 0").count() == labor_df.count()
    assert_rows_equal(
        scores_df.where("anomaly_score > 2").select("row_seq", "main_reason"),
        [(10, "hours"), (20, "cost"), (30, "timing")],
    )


def test_tenfold_error_scores_higher_than_matched_reversals(spark):
    hours = [(40,), (-3,), *[(4,), (4,), (5,), (-4,)] * 10]
    scores_df = anomalies.booking_anomaly_scores(
        extract(spark, LABOR, "hours_worked", hours), extract(spark, ROUTING)
    )
    assert_rows_equal(
        scores_df.where("anomaly_score > 5").select("hours_worked"), [(40,), (-3,)]
    )


@pytest.mark.parametrize("scale, allowed", [("sf0.01", 1.1), ("sf0.1", 0.8)])
def test_ship_date_forecast_error_is_within_allowed_ratio_of_due_date_baseline(
    spark, scale, allowed
):
    result = QUERIES["ship_date_forecast"](spark, get_data_dir(scale)).toArrow()
    open_orders_sql = """SELECT row_seq, day, ship_date - day, greatest(due_date - day, 1)
                   FROM (SELECT *, max(ship_date) OVER () - 210 AS day FROM sales_orders
                         WHERE order_date IS NOT NULL AND quantity > 0)
                   WHERE order_date <= day AND ship_date > day"""
    assert_rows_equal(
        result.drop_columns("predicted_days"),
        connect_duckdb(get_data_dir(scale)).sql(open_orders_sql).fetchall(),
    )
    actual, baseline, predicted = (
        result[f"{kind}_days"].to_numpy()
        for kind in ("actual", "baseline", "predicted")
    )
    assert predicted.min() >= 1
    assert (
        np.abs(predicted - actual).mean() <= allowed * np.abs(baseline - actual).mean()
    )


def test_ship_date_prediction_does_not_leak_future_data(spark):
    def predict(ship_date, future_bookings):
        past_orders = [(str(n), "2022-01-01", f"2022-{n:02d}-15") for n in range(2, 12)]
        orders_df = extract(
            spark,
            SALES_ORDERS,
            "order_id order_date ship_date",
            [*past_orders, ("1", "2022-06-01", ship_date)],
        )
        labor_df = extract(spark, LABOR, "end_ts", [("2022-12-01",), *future_bookings])
        predictions_df = shipments.predict_ship_days(
            orders_df, labor_df, extract(spark, ROUTING), date(2023, 1, 1)
        )
        return predictions_df.select("order_id", "predicted_days")

    assert_rows_equal(
        predict("2023-01-02", []), collect_tuples(predict(None, [("2023-01-02",)]))
    )


def test_booking_posted_months_late_is_a_timing_anomaly(spark):
    periods = ["Period 05 2023", "Period 13 2022", *["Period 12 2022"] * 40]
    labor_df = extract(
        spark,
        LABOR,
        "fiscal_period end_ts",
        [(period, "2022-12-05") for period in periods],
    )
    scores_df = anomalies.booking_anomaly_scores(labor_df, extract(spark, ROUTING))
    assert_rows_equal(
        scores_df.where("anomaly_score > 0").select("row_seq", "main_reason"),
        [(10, "timing")],
    )


def test_fitted_standards_are_non_negative(spark):
    hours_fns = {
        "10": lambda quantity: 2 + 3 * quantity,
        "20": lambda quantity: 9 - quantity,
        "30": lambda quantity: 2 * quantity - 1,
    }
    bookings = [
        (step, str(quantity), quantity, fn(quantity))
        for step, fn in hours_fns.items()
        for quantity in range(1, 6)
    ]
    fitted_df = standards.fitted_routing_standards(
        extract(spark, LABOR, "operation order_id operation_qty hours_worked", bookings)
    )
    assert_rows_equal(
        fitted_df, [("M", 10, 5, 2, 3), ("M", 20, 5, 6, 0), ("M", 30, 5, 0, 95 / 55)]
    )


def test_approx_quartiles_have_rank_error_within_one_percent(data):
    sorted_prices_sql = """SELECT material, list(price ORDER BY price) FROM @period_purchases
                       WHERE material IS NOT NULL AND price IS NOT NULL GROUP BY material"""
    prices_by_material = dict(collect_tuples(data.exact(sorted_prices_sql)))
    result = collect_tuples(data.run("approx_price_quartiles"))
    assert len(result) == len(prices_by_material)
    for material, count, min_price, max_price, *quartiles in result:
        sorted_prices = prices_by_material[material]
        assert (count, min_price, max_price) == (
            len(sorted_prices),
            sorted_prices[0],
            sorted_prices[-1],
        )
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            low = math.floor(p * (count - 1) - 0.01 * count)
            high = math.ceil(p * (count - 1) + 0.01 * count)
            assert (
                sorted_prices[max(low, 0)]
                <= estimate
                <= sorted_prices[min(high, count - 1)]
            )


def test_approx_distinct_orders_are_within_tolerance_at_every_cube_level(data):
    exact_counts = data.exact(
        """SELECT ['center_month', 'center', 'month', 'total'][grouping(work_center, month_start) + 1],
                  work_center, month_start, count(*), count(DISTINCT order_id)
           FROM (SELECT *, date_trunc('month', end_ts)::DATE AS month_start FROM labor)
           WHERE order_id <> '#' AND work_center <> '#' AND end_ts IS NOT NULL
           GROUP BY CUBE (work_center, month_start)"""
    )
    expected, actual = (
        {row[:4]: row[4] for row in collect_tuples(table)}
        for table in (exact_counts, data.run("approx_distinct_orders"))
    )
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[group] - count) <= max(2, 0.05 * count)
        for group, count in expected.items()
    )


def test_frequent_materials_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {
        "common": 20_000,
        "frequent": 1200,
        "scarce": 590,
        **{f"once{n}": 1 for n in range(38_210)},
    }
    labor_df = frame(
        spark,
        "work_center string, material string",
        [("A", name) for name, n in counts.items() for _ in range(n)],
    )
    estimates = {
        material: (bookings, total)
        for _, material, bookings, total in collect_tuples(
            sketches.approx_frequent_materials(labor_df)
        )
    }
    assert estimates.keys() == {"common", "frequent"}
    assert all(
        total == 60_000 and abs(bookings - counts[name]) <= 600
        for name, (bookings, total) in estimates.items()
    )
