"""Tests for model accuracy on held-out data, target leakage and edge cases."""

import json
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayscope.catalog import QUERIES
from stayscope.crosscheck import expand_sql
from stayscope.functions.parsing import parse_date
from stayscope.models import (
    closures,
    occupancy,
    places,
    price,
    price_index,
    queries,
    superhost,
)
from stayscope.sources.landed import read_table
from tests.support import (
    assert_same_rows,
    raw_calendar,
    raw_listings,
    collect_sorted_rows,
    run_sql,
)

DEGREES_PER_METRE = 1 / 111_195


def test_price_model_beats_median_baseline_without_leakage(spark, large_sample_dir):
    listings = read_table(spark, large_sample_dir, "raw_listings")
    result = price.price_model(listings).orderBy("id").toPandas()
    train, test = (result[result["split"] == split] for split in ("train", "test"))
    error = np.abs(np.log(test["predicted_price"] / test["price"])).mean()
    assert error <= 0.7 * np.abs(np.log(train["price"].median() / test["price"])).mean()
    assert result["id"].is_unique and (result["predicted_price"] > 0).all()

    altered_df = listings.withColumn(
        "price", F.when(F.col("id") % 5 == 0, "$9,999").otherwise(F.col("price"))
    )
    altered_result = price.price_model(altered_df).orderBy("id").toPandas()
    assert (
        altered_result["predicted_price"].tolist() == result["predicted_price"].tolist()
    )


def test_superhost_model_meets_auc_threshold_without_leakage(spark, large_sample_dir):
    listings = read_table(spark, large_sample_dir, "raw_listings")
    result = superhost.superhost_model(listings).orderBy("host_id").toPandas()
    test = result[result["split"] == "test"]
    is_superhost = test["is_superhost"].astype(bool)
    margins = (
        test["score"][is_superhost].to_numpy()[:, None]
        - test["score"][~is_superhost].to_numpy()
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.75
    assert result["score"].between(0, 1).all()

    label = F.when(F.col("host_id") % 5 == 0, "t").otherwise(F.col("host_is_superhost"))
    altered_result = (
        superhost.superhost_model(listings.withColumn("host_is_superhost", label))
        .orderBy("host_id")
        .toPandas()
    )
    assert altered_result["score"].tolist() == pytest.approx(result["score"].tolist())


def test_occupancy_model_beats_mean_baseline_without_leakage(spark, sample_dir):
    calendar = read_table(spark, sample_dir, "raw_calendar").dropna(subset="listing_id")
    held_out = (
        F.datediff(
            F.max(parse_date("date")).over(Window.partitionBy("city")),
            parse_date("date"),
        )
        < 14
    )
    calendar = calendar.withColumn("held_out", held_out)
    booked = F.coalesce(F.col("available").isin("f", "F"), F.lit(False)).cast("int")
    baseline = calendar.where(~F.col("held_out")).agg(F.avg(booked)).first()[0]
    result = (
        occupancy.occupancy_model(calendar).orderBy("city", "listing_id").toPandas()
    )
    error = (result["predicted_share"] - result["actual_share"]).abs().mean()
    assert error <= 0.92 * (baseline - result["actual_share"]).abs().mean()

    altered_df = calendar.withColumn(
        "available", F.when(F.col("held_out"), "f").otherwise(F.col("available"))
    )
    altered_result = (
        occupancy.occupancy_model(altered_df).orderBy("city", "listing_id").toPandas()
    )
    assert altered_result["predicted_share"].tolist() == pytest.approx(
        result["predicted_share"].tolist()
    )


def test_occupancy_model_covers_listings_with_train_and_test_nights(spark, awkward_dir):
    sql = """SELECT city, listing_id, count(*) FILTER (held_out) AS test_nights,
            count(*) FILTER (held_out AND NOT available) / test_nights
        FROM (SELECT *, max(date) OVER (PARTITION BY city) - date < 14 AS held_out
              FROM nights WHERE listing_id IS NOT NULL AND date IS NOT NULL)
        GROUP BY city, listing_id HAVING test_nights BETWEEN 1 AND count(*) - 1"""
    result = queries.occupancy_model(spark, awkward_dir).where(
        F.col("predicted_share").between(0, 1)
    )
    assert_same_rows(
        result.drop("predicted_share"), run_sql(awkward_dir, expand_sql(sql))[1]
    )


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_converged(spark, request, data):
    result = queries.listing_segments(spark, request.getfixturevalue(data)).toPandas()
    features = np.column_stack(
        [np.log(result["price_ratio"]), result["bedrooms"], result["booked_share"]]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result["segment"].to_numpy()
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(6)])
    assert (
        ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.45 * (scaled**2).sum()
    assert np.allclose(result.groupby("city")["price_ratio"].mean(), 1)


@pytest.mark.parametrize(
    ("name", "answer"),
    [
        ("price_model", "predicted_price"),
        ("superhost_model", "score"),
        ("listing_segments", "segment"),
    ],
)
def test_models_return_finite_predictions_for_dirty_data(
    spark, awkward_dir, name, answer
):
    predictions = QUERIES[name](spark, awkward_dir).select(answer).toPandas()[answer]
    assert len(predictions) > 30 and np.isfinite(predictions).all()


@pytest.mark.parametrize(
    "name",
    [
        "price_model",
        "superhost_model",
        "occupancy_model",
        "listing_segments",
        "monthly_price_index",
        "relisted_homes",
        "booked_or_blocked",
        "blocked_stretches",
    ],
)
def test_models_accept_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_models_handle_insufficient_training_data(spark):
    no_training_df = raw_listings(spark, [{"id": 5}, {"id": 6, "price": None}])
    assert collect_sorted_rows(
        price.price_model(no_training_df), "split", "predicted_price"
    ) == [("test", None), ("unpriced", None)]
    single_example_df = raw_listings(
        spark, [{"id": 1}, {"id": 5, "city": "Unseen", "bedrooms": "1e300"}]
    )
    assert collect_sorted_rows(
        price.price_model(single_example_df), "predicted_price"
    ) == [(100.0,), (100.0,)]
    single_class_df = raw_listings(
        spark, [{"host_id": 1, "host_is_superhost": "t"}, {"host_id": 2}]
    )
    assert collect_sorted_rows(superhost.superhost_model(single_class_df)) == [
        (1, "train", True, None),
        (2, "unknown", None, None),
    ]


def test_rare_amenity_and_large_capacity_each_increase_predicted_price(spark):
    common_amenities = [f"common {i}" for i in range(1100)]

    def make_listing(listing_id, guests, *rare_amenities):
        nightly_price = str(20 * guests * (3 if rare_amenities else 1))
        return {
            "id": listing_id,
            "accommodates": str(guests),
            "amenities": json.dumps([*common_amenities, *rare_amenities]),
            "price": nightly_price,
        }

    train_rows = [
        make_listing(5 * i + 1, 1 + i % 40, *["helipad"] * (i % 9 == 0))
        for i in range(120)
    ]
    listings = raw_listings(
        spark,
        [
            *train_rows,
            make_listing(0, 13),
            make_listing(5, 30),
            make_listing(10, 13, "helipad"),
        ],
    )
    predicted = dict(
        collect_sorted_rows(price.price_model(listings), "id", "predicted_price")
    )
    assert predicted[5] > 1.3 * predicted[0] and predicted[10] > 1.3 * predicted[0]


def test_occupancy_forecast_changes_smoothly_with_listing_count(spark):
    def forecast(listing_count):
        days = [
            (str(date(2026, 1, 1) + timedelta(day)), "t" if day < 28 else "f", "$1")
            for day in range(56)
        ]
        calendar = raw_calendar(
            spark,
            [(listing_id, *day) for listing_id in range(listing_count) for day in days],
        )
        return occupancy.occupancy_model(calendar).first().predicted_share

    assert forecast(29) == pytest.approx(forecast(30), abs=0.01)


def test_distinct_units_in_same_building_are_not_duplicates(spark):
    base_listing = {
        "host_id": 1,
        "latitude": "0",
        "longitude": "0",
        "room_type": "Entire home/apt",
    }
    room = base_listing | {"bedrooms": "1", "room_type": "Private room"}
    listings = [
        base_listing | {"name": "Harbour House", "bedrooms": "5"},
        room | {"name": "Harbour House Room 1"},
        room | {"name": "Harbour House Room 2"},
        base_listing | {"name": "Harbour House Penthouse", "bedrooms": "3"},
        room | {"name": "Harbour House"},
        room | {"name": "Harbour House, room 2 (new)"},
    ]
    assert collect_sorted_rows(
        places.relisted_homes(raw_listings(spark, listings)), "id", "home_id"
    ) == [(2, 2), (5, 2)]


def test_price_index_matches_full_least_squares_fit(spark, sample_dir):
    sql = """SELECT city, listing_id, date_trunc('month', date)::DATE, ln(avg(price)) FROM nights
        WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available AND price > 0 GROUP BY ALL"""
    rows_by_city, expected = defaultdict(list), []
    for city, *row in run_sql(sample_dir, expand_sql(sql))[1]:
        rows_by_city[city].append(row)
    for city, rows in rows_by_city.items():
        listing_ids, months, log_prices = map(np.array, zip(*rows))
        month_dummies = months[:, None] == np.unique(months)
        design = np.hstack(
            [month_dummies, listing_ids[:, None] == np.unique(listing_ids)]
        )
        effects = np.linalg.lstsq(design.astype(float), log_prices, rcond=None)[0]
        reachable = np.linalg.matrix_power(design.T @ design, 64)[0]
        expected += [
            (
                city,
                month,
                int(month_dummies[:, i].sum()),
                100 * np.exp(effects[i] - effects[0]) if reachable[i] else None,
            )
            for i, month in enumerate(np.unique(months))
        ]
    assert_same_rows(queries.monthly_price_index(spark, sample_dir), expected)


def test_price_index_chains_shared_listings_and_is_null_for_disconnected_months(spark):
    prices = [
        (1, 1, 100),
        (1, 2, 110),
        (2, 2, 500),
        (2, 3, 1000),
        (3, 4, 70),
        (3, 5, 80),
    ]
    calendar = raw_calendar(
        spark,
        [
            (listing_id, f"2026-0{month}-15", "t", f"${amount}")
            for listing_id, month, amount in prices
        ],
    )
    calendar = calendar.union(
        raw_calendar(spark, [(1, "2026-09-01", "t", "$5")], city="B")
    )
    index_df = price_index.monthly_price_index(calendar).select(
        F.month("month"), "price_index"
    )
    assert_same_rows(
        index_df, [(1, 100.0), (2, 110.0), (3, 220.0), (4, None), (5, None), (9, 100.0)]
    )


def test_relisted_homes_require_proximity_similar_name_and_same_size_or_host(spark):
    def make_listing(name, metres_north=0, **overrides):
        return {
            "name": name,
            "latitude": str(metres_north * DEGREES_PER_METRE),
            "longitude": "180",
            "bedrooms": "2",
        } | overrides

    listings = [
        make_listing("Quiet flat with stove"),
        make_listing("Quiet flat with stove (new)", 40, longitude="-180"),
        make_listing("With stove: QUIET flat II", 80, bedrooms="2.0", price=None),
        make_listing("Quiet flat with desk", 5),
        make_listing("Quiet flat with stove", 5, bedrooms="3"),
        make_listing("Quiet flat with stove", 500),
        make_listing("Quiet flat with stove", city="B"),
        make_listing("Quiet flat with stove", 500, id=5),
        make_listing(None),
        make_listing("N/A"),
        make_listing("Tiled loft by the mill", 900, host_id=1),
        make_listing("Tiled loft by the mill\nAsk us anything", 910),
        make_listing("Tiled loft by the mill", 920, host_id=1, bedrooms=None),
        make_listing("Tiled loft", 900),
    ]
    result = places.relisted_homes(raw_listings(spark, listings))
    assert collect_sorted_rows(
        result, "id", "home_id", "home_listings", "is_duplicate", "distance_m"
    ) == [
        (0, 0, 3, False, 0.0),
        (1, 0, 3, True, 40.0),
        (2, 0, 3, True, 80.0),
        (10, 10, 3, False, 0.0),
        (11, 10, 3, True, 10.0),
        (12, 10, 3, True, 20.0),
    ]


def test_detects_each_blocked_night_reason(spark):
    def make_calendar(patterns):
        flags = {"#": "f", ".": "t", "?": None}
        rows = [
            (listing_id, str(date(2026, 3, 1) + timedelta(day)), flags[symbol], "$1")
            for listing_id, pattern in patterns.items()
            for day, symbol in enumerate(pattern)
        ]
        return raw_calendar(spark, rows)

    calendar = make_calendar(
        {
            0: "..###..####.",
            1: "#" * 20 + "?" + "#" * 20,
            2: ".####..##.",
            3: ".##.########.",
            4: ".##.###.." + "#" * 40,
            5: ".##.########.",
            6: ".##.########.",
            7: "." + "#" * 35 + ".",
            8: ".########.",
            9: ".########.",
            10: ".###.",
            11: "#.##.###.#",
        }
    )
    superseded = make_calendar({0: "." * 12, 2: "#####"}).withColumn(
        "snapshot_date", F.lit(date(2026, 2, 1))
    )
    latest = make_calendar({0: "..###..####.", 2: "....#", 5: "#", 10: "....."})
    updates = superseded.union(latest.select("*", F.lit(date(2026, 3, 1))))
    stale = {"last_review": "2024-01-01"}
    active = {"last_review": "2026-01-01"}
    monthly_rental = active | {"minimum_nights": "30"}
    never_reviewed = {}
    new_host = {"host_since": "2026-01-01"}
    listing_rows = [
        {},
        {},
        {},
        stale,
        active,
        stale,
        stale,
        monthly_rental,
        never_reviewed,
        new_host,
    ]
    listings = raw_listings(spark, [*listing_rows, {}, {"minimum_nights": "3"}])
    reviews = spark.createDataFrame(
        [("A", 6, "2026-02-01")], "city string, listing_id bigint, date string"
    )

    blocked = closures.blocked_stretches(listings, calendar, updates, reviews)
    assert collect_sorted_rows(blocked, "listing_id", "nights", "reason") == [
        (1, 40, "never_open"),
        (2, 4, "reopened"),
        (3, 8, "dormant"),
        (4, 40, "too_long"),
        (8, 8, "dormant"),
        (11, 2, "too_short"),
    ]
    summary = closures.booked_or_blocked(listings, calendar, updates, reviews).where(
        "listing_id IN (1, 4)"
    )
    columns = (
        "listing_id",
        "open_nights",
        "booked_nights",
        "blocked_nights",
        "corrected_occupancy_pct",
    )
    assert collect_sorted_rows(summary, *columns) == [
        (1, 0, 0, 40, None),
        (4, 4, 5, 40, 500 / 9),
    ]


def test_blocked_night_precision_and_recall_against_host_reports(
    spark, large_sample_dir
):
    reports = read_table(spark, large_sample_dir, "night_reports").where(
        F.col("reason").isin("booked", "blocked")
    )
    reports = reports.select(
        "city",
        "listing_id",
        parse_date("date").alias("date"),
        F.col("reason").alias("said"),
    )
    joined_df = reports.join(
        queries.blocked_stretches(spark, large_sample_dir), ["city", "listing_id"]
    )
    label_counts = dict(
        collect_sorted_rows(
            joined_df.where("date BETWEEN start_date AND end_date")
            .groupBy("said")
            .count()
        )
    )
    assert (
        label_counts["blocked"] > 2 * label_counts["booked"]
        and label_counts["blocked"] > reports.where("said = 'blocked'").count() / 2
    )


def test_booked_and_blocked_nights_sum_to_unavailable_nights(spark, awkward_dir):
    sql = """SELECT city, listing_id, count(DISTINCT date), count(DISTINCT date) FILTER (NOT available)
        FROM nights WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL GROUP BY ALL"""
    totals = queries.booked_or_blocked(spark, awkward_dir).selectExpr(
        "city",
        "listing_id",
        "open_nights + booked_nights + blocked_nights",
        "booked_nights + blocked_nights",
    )
    assert_same_rows(totals, run_sql(awkward_dir, expand_sql(sql))[1])
