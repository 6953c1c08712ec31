"""Test sketch error bounds and that stratified samples are exactly sized, unbiased and reproducible."""

import bisect
import math
import statistics
from collections import Counter, defaultdict

import pytest

from stayscope.crosscheck import expand_sql
from stayscope.quality import estimates, queries
from stayscope.sources.landed import read_table
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[tuple], key_size: int) -> dict[tuple, tuple]:
    return {row[:key_size]: row[key_size:] for row in rows}


def query_exact_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, expand_sql(statement))[1]


def assert_counts_exact_and_estimates_close(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    for key, (count, distinct_count) in expected.items():
        assert actual[key] == (count, pytest.approx(distinct_count, rel=0.05)), key


def test_column_cardinality(spark, data_dir):
    exact_sql = """SELECT city, column_name, count(value), count(DISTINCT value)
        FROM header_columns LEFT JOIN raw_cells USING (city, column_name) GROUP BY ALL"""
    actual = collect_sorted_rows(queries.approx_column_cardinality(spark, data_dir))
    assert_counts_exact_and_estimates_close(
        index_by_key(actual, 2), index_by_key(query_exact_rows(data_dir, exact_sql), 2)
    )


def test_bookable_listings(spark, data_dir):
    exact_sql = """SELECT ['city_month', 'city', 'month', 'all'][grouping(city, month) + 1], city, month,
            count(*), count(DISTINCT listing_id)
        FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM nights)
        WHERE available AND listing_id IS NOT NULL AND date IS NOT NULL
        GROUP BY CUBE (city, month) HAVING count(*) > 0"""
    actual = collect_sorted_rows(queries.approx_bookable_listings(spark, data_dir))
    assert_counts_exact_and_estimates_close(
        index_by_key(actual, 3), index_by_key(query_exact_rows(data_dir, exact_sql), 3)
    )


def test_price_quantiles(spark, data_dir):
    monthly_prices_sql = """SELECT city, date_trunc('month', date)::DATE, list(price ORDER BY price)
        FROM nights WHERE date IS NOT NULL AND price > 0 GROUP BY ALL"""
    expected = index_by_key(query_exact_rows(data_dir, monthly_prices_sql), 2)
    actual = index_by_key(
        collect_sorted_rows(queries.approx_price_quantiles(spark, data_dir)), 2
    )
    assert actual.keys() == expected.keys()
    for key, (prices,) in expected.items():
        count, *quantiles = actual[key]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for fraction, price in zip(estimates.PRICE_QUANTILES.values(), quantiles):
            min_rank = bisect.bisect_left(prices, price) + 1
            max_rank = bisect.bisect_right(prices, price)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )


def test_frequent_values(spark, data_dir):
    exact_sql = f"""SELECT column_name, value, count(*), (SELECT count(*) FROM raw_listings) AS total
        FROM raw_cells WHERE column_name IN {estimates.KEY_LISTING_COLUMNS}
        GROUP BY column_name, value HAVING count(*) * 100 >= total"""
    assert collect_sorted_rows(
        queries.approx_frequent_values(spark, data_dir)
    ) == sorted(query_exact_rows(data_dir, exact_sql))


def test_sample_takes_ten_percent_of_each_stratum(spark, data_dir):
    listings = query_exact_rows(
        data_dir, "SELECT city, id, room_type, price FROM homes"
    )
    stratum_sizes = Counter((city, room_type) for city, _, room_type, _ in listings)
    sampled_rows = collect_sorted_rows(queries.sample_listings(spark, data_dir))
    assert len({row[:4] for row in sampled_rows} & set(listings)) == len(sampled_rows)
    assert Counter(
        (city, room_type, *counts) for city, _, room_type, _, *counts in sampled_rows
    ) == {
        (*stratum, size, math.ceil(size / 10)): math.ceil(size / 10)
        for stratum, size in stratum_sizes.items()
    }


def test_sample_is_deterministic_per_seed_and_unbiased(spark, large_sample_dir):
    listings_df = read_table(spark, large_sample_dir, "raw_listings")
    sampled_keys = set(
        collect_sorted_rows(estimates.sample_listings(listings_df), "city", "id")
    )
    assert (
        set(
            collect_sorted_rows(
                estimates.sample_listings(listings_df.repartition(7)), "city", "id"
            )
        )
        == sampled_keys
    )
    assert (
        set(
            collect_sorted_rows(
                estimates.sample_listings(listings_df, seed=1), "city", "id"
            )
        )
        != sampled_keys
    )

    strata = defaultdict(list)
    for city, room_type, *values in query_exact_rows(
        large_sample_dir, "SELECT city, room_type, id, price, row_ord FROM homes"
    ):
        strata[city, room_type].append(values)
    for column_index in range(3):
        above_median = [
            listing[column_index]
            > statistics.median(other[column_index] for other in listings)
            for (city, _), listings in strata.items()
            for listing in listings
            if len(listings) >= 20 and (city, listing[0]) in sampled_keys
        ]
        assert 0.4 <= statistics.mean(above_median) <= 0.6
