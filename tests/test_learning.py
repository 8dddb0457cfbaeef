"""Evaluate models on held-out sales and compare approximate aggregates with exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    minimal_extracts,
    order,
    product,
    date_event,
    table,
    user,
    write_extracts,
)
from tests.comparing import assert_same_rows, sql_rows
from tillhouse.analytics.customers import approx_customers_per_store
from tillhouse.analytics.sales import approx_order_value_quantiles
from tillhouse.analytics.sql import CUSTOMER_VALUE, CUSTOMERS_PER_STORE, ORDER_VALUES
from tillhouse.changes.sql import UPSERTED_PRODUCTS
from tillhouse.learning import recommendations
from tillhouse.learning.categories import (
    predict_product_category,
    with_predicted_category,
)
from tillhouse.learning.forecast import forecast_category_demand
from tillhouse.learning.repeat_purchase import predict_repeat_purchase
from tillhouse.learning.segments import customer_segments
from tillhouse.plans.sql import SALE_MONTH, with_star_ctes
from tillhouse.quality.profiles import approx_source_profile


def test_segments_are_compact_and_use_standardized_features(spark, large_sample_dir):
    segments = customer_segments(spark, large_sample_dir).orderBy("user_uuid").collect()
    features_sql = f"""SELECT user_uuid, ln(1 + recency_days), ln(sale_count), ln(1 + greatest(total_spend, 0))
                 FROM ({CUSTOMER_VALUE}) WHERE sale_count > 0 ORDER BY 1"""
    log_features = np.array(
        [row[1:] for row in sql_rows(features_sql, large_sample_dir)]
    )
    features = np.array([row[1:4] for row in segments])
    labels = np.array([row.segment for row in segments])
    assert features == pytest.approx(
        (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    )

    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_identical_customers_share_one_segment(spark, tmp_path):
    extracts = minimal_extracts(
        legacy_users=[user(1), user(2), user(3)],
        orders_table=[order(user=1), order(user=2)],
    )
    segments_df = customer_segments(spark, write_extracts(tmp_path, **extracts))
    assert_same_rows(segments_df.drop("user_uuid"), [(0.0, 0.0, 0.0, 0)] * 2)


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_forecast_outperforms_prior_year_mean_baseline(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    demand_sql = with_star_ctes(
        f"""SELECT category, {SALE_MONTH}, count(*) FROM fact_orders
                           JOIN dim_products USING (product_code) JOIN dim_dates USING (date_uuid) GROUP BY ALL"""
    )
    demand = Counter(
        {
            (category, month): orders
            for category, month, orders in sql_rows(demand_sql, source_dir)
        }
    )
    forecast = forecast_category_demand(spark, source_dir).collect()

    categories = {category for category, month in demand if month.year < 2024}
    assert sorted(row[:2] for row in forecast) == sorted(
        (name, date(2024, m, 1)) for name in categories for m in range(1, 13)
    )
    assert all(
        row.actual_orders == demand[row[:2]] and row.forecast_orders >= 0
        for row in forecast
    )
    baseline = {
        name: sum(demand[name, date(2023, month, 1)] for month in range(1, 13)) / 12
        for name in categories
    }
    absolute_error = sum(
        abs(row.forecast_orders - row.actual_orders) for row in forecast
    )
    assert absolute_error < 0.9 * sum(
        abs(baseline[row.category] - row.actual_orders) for row in forecast
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (forecast_category_demand, "actual_orders"),
        (predict_repeat_purchase, "bought_again"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(spark, tmp_path, model, outcome):
    events = [
        date_event(i, f"{2020 + i % 4}-{i % 11 + 1}-1 00:00:00") for i in range(40)
    ]
    events.append(date_event(99, "2024-1-1 00:00:00"))
    train_orders = [order(i, user=i % 17) for i in range(40)]

    def predict(folder, orders):
        extracts = minimal_extracts(
            legacy_users=list(map(user, range(17))),
            date_events=events,
            orders_table=orders,
        )
        return model(spark, write_extracts(tmp_path / folder, **extracts))

    before_df = predict("before", train_orders)
    after_df = predict("after", train_orders + [order(99, user=3)] * 50)
    assert_same_rows(after_df.drop(outcome), before_df.drop(outcome))
    assert [
        sum(bool(row[outcome]) for row in df.collect()) for df in (before_df, after_df)
    ] == [0, 1]


def test_predicts_new_product_categories_from_names(spark, large_sample_dir):
    predictions = predict_product_category(spark, large_sample_dir).collect()
    inserted_sql = f"SELECT product_code, product_name, category FROM ({UPSERTED_PRODUCTS}) WHERE action = 'inserted'"
    assert_same_rows(
        [row[:3] for row in predictions], sql_rows(inserted_sql, large_sample_dir)
    )
    assert (
        np.mean([row.stated_category == row.predicted_category for row in predictions])
        >= 0.75
    )


def test_classifier_ignores_case_and_falls_back_to_majority_category(spark):
    labelled_rows = [("plum jam", "food"), ("rye", "food"), ("Faß", "home")]
    train_df = table(spark, "product_name string, category string", labelled_rows)
    expected = [
        ("FASS", "home"),
        ("faß", "home"),
        ("Jam!", "food"),
        ("unheard of", "food"),
        ("", "food"),
    ]
    names_df = table(spark, "product_name string", [row[:1] for row in expected])
    assert_same_rows(with_predicted_category(names_df, train_df), expected)
    assert_same_rows(
        with_predicted_category(names_df, train_df.limit(0)),
        [(name, None) for name, _ in expected],
    )
    no_tokens_df = table(
        spark, "product_name string, category string", [("???", "home")]
    )
    assert_same_rows(
        with_predicted_category(names_df, no_tokens_df),
        [(name, "home") for name, _ in expected],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(
    spark, request, folder
):
    source_dir = request.getfixturevalue(folder)
    rows = predict_repeat_purchase(spark, source_dir).collect()
    labels_sql = with_star_ctes(
        """SELECT user_uuid, bool_or(year = '2024') FROM fact_orders JOIN dim_users USING (user_uuid)
                            JOIN dim_dates USING (date_uuid) GROUP BY ALL HAVING min(year) < '2024'"""
    )
    assert_same_rows(
        [(row.user_uuid, row.bought_again) for row in rows],
        sql_rows(labels_sql, source_dir),
    )

    probs = np.array([row.buy_probability for row in rows])
    labels = np.array([row.bought_again for row in rows])
    assert 0 <= probs.min() and probs.max() <= 1
    assert (np.sign(probs[labels][:, None] - probs[~labels]).mean() + 1) / 2 >= 0.75
    assert abs(probs.mean() - labels.mean()) <= 0.1


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_recommendations_exclude_purchases_and_approach_bestseller_hit_rate(
    spark, request, folder
):
    source_dir = request.getfixturevalue(folder)
    purchases_sql = with_star_ctes(
        """SELECT DISTINCT user_uuid, product_code, year FROM fact_orders
                             JOIN dim_users USING (user_uuid) JOIN dim_products USING (product_code)
                             JOIN dim_dates USING (date_uuid) WHERE product_quantity > 0 AND year <= '2024'"""
    )
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user_id, code, year in sql_rows(purchases_sql, source_dir):
        (holdout_items if year == "2024" else train_items)[user_id].add(code)
    for row in (
        recommendations.recommend_products(spark, source_dir)
        .orderBy("list_rank")
        .collect()
    ):
        recs_by_user[row.user_uuid].append(row)
    buyer_counts = Counter(code for codes in train_items.values() for code in codes)
    bestsellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))

    assert recs_by_user.keys() == train_items.keys()
    hits = baseline_hits = 0
    for user_id, rows in recs_by_user.items():
        codes, scores = {row.product_code for row in rows}, [row.score for row in rows]
        assert [row.list_rank for row in rows] == list(
            range(1, 11)
        ) and scores == sorted(scores, reverse=True)
        assert (
            len(codes) == 10
            and codes <= buyer_counts.keys()
            and not codes & train_items[user_id]
        )
        baseline = [
            code
            for code in bestsellers[: 10 + len(train_items[user_id])]
            if code not in train_items[user_id]
        ][:10]
        hits += bool(codes & holdout_items[user_id])
        baseline_hits += bool(holdout_items[user_id].intersection(baseline))
    assert hits >= 0.9 * baseline_hits > 0


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_PLACES_PER_STRETCH", 4)
    rng = np.random.default_rng(5)
    purchased = {
        f"u{i}": set(rng.zipf(1.4, rng.integers(1, 12)) % 30) for i in range(40)
    }
    purchased |= {"nearly all": set(range(28)), "all": set(range(30))}
    rows = [
        (user_id, f"p{item}", "abc"[item % 3])
        for user_id, items in purchased.items()
        for item in items
    ]
    buyer_counts = Counter(row[1] for row in rows)
    category_counts = Counter(row[2] for row in rows)

    def score(items, candidate):
        in_category = sum(item % 3 == candidate % 3 for item in items)
        weight = in_category / category_counts[
            "abc"[candidate % 3]
        ] + recommendations.PRIOR_PURCHASES / len(rows)
        return float(weight * buyer_counts[f"p{candidate}"])

    scores = {
        user_id: [score(items, item) for item in set(range(30)) - items]
        for user_id, items in purchased.items()
    }
    ranked = {
        user_id: sorted(values, reverse=True) for user_id, values in scores.items()
    }
    expected = [
        (user_id, rank, value)
        for user_id in purchased
        for rank, value in enumerate(ranked[user_id][:5], start=1)
    ]
    purchases_df = table(
        spark, "user_uuid string, product_code string, category string", rows * 2
    )
    recs_df = recommendations.recommend(purchases_df, 5)
    assert_same_rows(recs_df.drop("product_code"), expected)


def make_purchases(spark, customer_count: int):
    """Generate one to nine purchases per customer from a catalogue of 200 products."""
    visits_df = spark.range(customer_count).selectExpr(
        "id", "explode(sequence(0, id % 9)) AS visit"
    )
    return visits_df.withColumn(
        "item", F.expr("pmod(hash(id, visit), 1 + pmod(hash(visit, id), 200))")
    ).selectExpr(
        "concat('u', id) AS user_uuid",
        "concat('p', item) AS product_code",
        "concat('c', item % 4) AS category",
    )


def test_candidates_for_typical_customers_are_not_shuffled(spark, capsys):
    recs_df = recommendations.recommend(make_purchases(spark, 1000), 20)
    assert len(recs_df.collect()) == 20_000
    recs_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 10_000


@pytest.mark.parametrize(
    "head", [0, 9], ids=["nobody within the head", "some within the head"]
)
def test_recommendations_are_independent_of_top_candidate_cutoff(
    spark, monkeypatch, head
):
    purchases_df = make_purchases(spark, 90)
    expected = sorted(recommendations.recommend(purchases_df, 5).collect())
    monkeypatch.setattr(recommendations, "_HEAD_PLACES", head)
    monkeypatch.setattr(recommendations, "_PLACES_PER_STRETCH", 4)
    assert sorted(recommendations.recommend(purchases_df, 5).collect()) == expected


def test_approx_customer_counts_are_within_tolerance(spark, large_sample_dir):
    exact = {
        row[:2]: row[2:] for row in sql_rows(CUSTOMERS_PER_STORE, large_sample_dir)
    }
    estimates = approx_customers_per_store(spark, large_sample_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, orders) for key, (orders, _) in exact.items()],
    )
    assert all(
        row.approx_customers == pytest.approx(exact[row[:2]][1], rel=0.03, abs=1)
        for row in estimates
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, large_sample_dir
):
    exact = dict(sql_rows(ORDER_VALUES, large_sample_dir))
    estimates = approx_order_value_quantiles(spark, large_sample_dir).collect()
    assert Counter(row.store_type for row in estimates) == dict.fromkeys(exact, 3)
    for store_type, quantile, count, value in estimates:
        values = exact[store_type]
        low_rank = bisect_left(values, value)
        high_rank = bisect_right(values, value)
        assert count == len(values) and low_rank < high_rank
        assert (
            low_rank <= (float(quantile) + 0.001) * count + 1
            and high_rank >= (float(quantile) - 0.001) * count - 1
        )


def test_source_profile_is_exact_except_for_distinct_counts(spark, sample_dir):
    profile = approx_source_profile(spark, sample_dir).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 49
    for source, column, *metrics in profile:
        counts_sql = f"""SELECT count(*), count(*) - count(cell), count(*) FILTER (cell = 'NULL'), count(DISTINCT cell)
                     FROM (SELECT CAST("{column}" AS VARCHAR) AS cell FROM {source})"""
        ((*exact_counts, distinct_count),) = sql_rows(counts_sql, sample_dir)
        assert metrics == [*exact_counts, pytest.approx(distinct_count, rel=0.03)]


def test_classifier_uses_rare_tokens_in_large_vocabulary(spark):
    def make_products(count: int, name_expr: str, category: str):
        return spark.range(count).selectExpr(
            f"{name_expr} AS product_name", f"'{category}' AS category"
        )

    common_tokens_df = make_products(
        60,
        "array_join(transform(sequence(1, 10000), i -> concat('w', id % 30 * 10000 + i)), ' ')",
        "food",
    )
    train_df = common_tokens_df.union(make_products(1, "'zither'", "music"))
    assert_same_rows(
        with_predicted_category(make_products(1, "'Zither'", "?"), train_df),
        [("Zither", "?", "music")],
    )


def test_forecast_extrapolates_rapid_growth(spark, tmp_path):
    events = [date_event(1, "2022-6-1 10:00:00"), date_event(2, "2023-6-1 10:00:00")]
    extracts = minimal_extracts(
        date_events=events, orders_table=[order(1)] * 10 + [order(2)] * 100
    )
    forecast = forecast_category_demand(
        spark, write_extracts(tmp_path, **extracts)
    ).collect()
    assert sum(row.forecast_orders for row in forecast) == pytest.approx(190)


def test_approx_quantiles_preserve_precision_of_large_values(spark, tmp_path):
    products = [product(1, product_price="£9999999999.99"), product(2)]
    extracts = minimal_extracts(
        products=products,
        orders_table=[order(units=32767), order(product=2), order(product=2)],
    )
    estimates = sorted(
        approx_order_value_quantiles(
            spark, write_extracts(tmp_path, **extracts)
        ).collect()
    )
    assert [str(row.order_value) for row in estimates] == [
        "10.00",
        "327669999999672.33",
        "327669999999672.33",
    ]
