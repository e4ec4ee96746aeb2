"""Test operators against brute-force references, with and without splitting skewed groups."""

import math
import random
import statistics
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakepub.errors import SchemaMismatchError
from lakepub.operators import filters, running_median
from lakepub.operators.keyed import diff_by_key, deduplicate_by_key
from lakepub.operators.lookup import lookup_join
from lakepub.operators.ordering import (
    order_by_keys,
    read_with_row_numbers,
    zero_pad_file_names,
    write_in_key_order,
)
from lakepub.operators.outliers import clip_outliers
from lakepub.operators.quantiles import count_rows, median, percentile, rank_values
from lakepub.operators.records import RecordSchema, conform, require_types
from lakepub.operators.running import (
    WindowFrame,
    RunningAggregate,
    prior_count,
    running_min,
    with_running_aggregates,
)
from lakepub.operators.running_median import with_prior_median
from lakepub.operators.skew import SLICE, find_hot_keys, slice_hot_groups
from lakepub.runtime import fits_broadcast, session_settings, create_local_dataframe
from tests.compare import assert_rows_equal


@pytest.fixture(params=["whole", "split"])
def either_path(request):
    if request.param == "split":
        request.getfixturevalue("as_if_large")


def generate_skewed_histories(value_fn, seed=1):
    """Generate (group, time, value) rows with two hot keys (one null) and many small groups."""
    rng = random.Random(seed)
    groups = [rng.choice([None, 0, 0, rng.randrange(1, 150)]) for _ in range(900)]
    return [(group, time, value_fn(rng, time)) for time, group in enumerate(groups)]


def with_prior_values(rows):
    prior_by_group = defaultdict(list)
    for row in rows:
        yield row, list(prior_by_group[row[0]])
        prior_by_group[row[0]] += [] if row[2] is None else [row[2]]


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_exclude_tagged_drops_rows_with_matching_or_null_tags(spark):
    tag_lists = [None, [], ["x"], [None], ["x", None], ["bad"], ["Bad"]]
    df = create_local_dataframe(
        spark, [(tags,) for tags in tag_lists], "tags array<string>"
    )
    assert_rows_equal(
        filters.exclude_tagged(df, "tags", "bad"), [([],), (["x"],), (["Bad"],)]
    )


def test_conform_fills_only_null_and_missing_fields(spark):
    schema = RecordSchema(
        {"a": "bigint", "b": "string", "c": "double"}, {"a": 7, "b": "x", "c": 1.5}
    )
    conformed_df = conform(
        create_local_dataframe(spark, [(0, None, 9)], "a int, b string, z int"), schema
    )
    assert dict(conformed_df.dtypes) == schema.types
    assert_rows_equal(conformed_df, [(0, "x", 1.5)])
    assert_rows_equal(conform(conformed_df, schema), conformed_df)


def test_require_types_allows_only_lossless_casts(spark):
    noon = datetime(2024, 6, 1, 12)
    df = create_local_dataframe(
        spark, [(1, noon.replace(tzinfo=timezone.utc))], "id int, at timestamp"
    )
    assert_rows_equal(
        require_types(df, {"id": "bigint", "at": "timestamp_ntz"}, "rows"), [(1, noon)]
    )
    for types in ({"id": "smallint"}, {"id": "string"}, {"other": "int"}):
        with pytest.raises(SchemaMismatchError):
            require_types(df, types, "rows")


def test_deduplicate_keeps_one_intact_row_per_key(spark):
    rows = [
        (1, 2, None),
        (1, 1, 9.0),
        (2, None, 5.0),
        (2, None, math.nan),
        (None, 1, 1.0),
    ]
    df = create_local_dataframe(spark, rows, "key int, version int, value double")
    deduplicated_df = deduplicate_by_key(df, ["key"], ["version"], count_as="rows")
    assert_rows_equal(
        deduplicated_df, [(1, 2, None, 2), (2, None, math.nan, 2), (None, 1, 1.0, 1)]
    )
    assert_rows_equal(
        deduplicate_by_key(df.select("key"), ["key"]), [(1,), (2,), (None,)]
    )


def test_deduplicate_preserves_map_columns(spark):
    rows = [
        (1, {"a": 1}, 1),
        (1, {"b": 2}, 2),
        (2, {"a": 1}, 1),
        (2, {"b": 1}, 1),
        (3, None, 1),
    ]
    for input_rows in (rows, rows[::-1]):
        df = create_local_dataframe(
            spark, input_rows, "key int, counts map<string,int>, version int"
        )
        assert deduplicate_by_key(df, ["key"], ["version"]).sort("key").collect() == [
            rows[1],
            rows[3],
            rows[4],
        ]


def test_diff_treats_nans_as_equal_and_null_to_value_as_update(spark):
    existing_df = create_local_dataframe(
        spark, [(1, math.nan), (2, None), (3, None)], "key int, value double"
    )
    incoming_df = create_local_dataframe(
        spark, [(1, math.nan), (2, 0.0), (4, None)], "key int, value double"
    )
    assert_rows_equal(
        diff_by_key(existing_df, incoming_df, ["key"]),
        [(2, 0.0, "update"), (3, None, "delete"), (4, None, "insert")],
    )


def test_running_aggregates_match_reference(spark, either_path):
    rows = generate_skewed_histories(
        lambda rng, time: None if time < 99 else rng.choice([None, *range(-99, 99)])
    )
    aggregates = {
        "before": prior_count("value"),
        "least": running_min("value", default=1000),
        "sum_before": RunningAggregate("sum", "value", WindowFrame.BEFORE),
        "greatest": RunningAggregate("max", "value", WindowFrame.WHOLE),
    }
    expected = []
    for row, prior_values in with_prior_values(rows):
        running_values = prior_values + ([] if row[2] is None else [row[2]])
        group_values = [
            value for group, _, value in rows if group == row[0] and value is not None
        ]
        prior_sum = sum(prior_values) if prior_values else None
        cumulative_min = min(running_values, default=1000)
        group_max = max(group_values, default=None)
        expected.append((*row, len(prior_values), cumulative_min, prior_sum, group_max))
    df = create_local_dataframe(spark, rows, "group int, time int, value int")
    assert_rows_equal(
        with_running_aggregates(df, ["group"], ["time"], aggregates), expected
    )


def test_duplicate_rows_are_sliced_and_numbered_without_gaps(spark, as_if_large):
    duplicates_df = spark.range(3000).select(
        F.lit(1).alias("group"), F.lit(0).alias("time")
    )
    counts_df = with_running_aggregates(
        duplicates_df, ["group"], ["time"], {"before": prior_count("time")}
    )
    assert sorted(row.before for row in counts_df.collect()) == list(range(3000))
    slice_sizes_df = (
        slice_hot_groups(duplicates_df, ["group"], ["time"]).rows.groupBy(SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 300


@pytest.mark.parametrize("order", [["coarse", "same", "id"], ["same", "group", "id"]])
def test_secondary_sort_keys_apply_regardless_of_slice_boundaries(
    spark, as_if_large, order
):
    df = spark.range(3000).selectExpr(
        "1 AS group", "0 AS same", "id DIV 7 AS coarse", "id"
    )
    counts_df = with_running_aggregates(
        df, ["group"], order, {"before": prior_count("id")}
    )
    assert_rows_equal(counts_df.select("id", "before"), enumerate(range(3000)))
    slice_sizes_df = slice_hot_groups(df, ["group"], order).rows.groupBy(SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 300


def test_only_hot_groups_are_sliced_and_slices_are_balanced(spark, as_if_large):
    group_col = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("group")
    )
    df = spark.range(60_000).select(group_col, F.xxhash64("id").alias("time"))
    assert [row.group for row in find_hot_keys(df, ["group"]).collect()] == [-1]
    sliced = slice_hot_groups(df, ["group"], ["time"])
    assert sliced.hot_rows.count() == 20_000
    assert (
        sliced.rows.groupBy("group", SLICE).count().agg(F.max("count")).first()[0]
        < 4000
    )
    assert slice_hot_groups(df.filter("group >= 0"), ["group"], ["time"]) is None


def test_running_aggregates_are_correct_with_over_a_thousand_slices(spark, as_if_large):
    df = spark.range(40_000).select((F.col("id") % 2).alias("group"), "id")
    settings = {
        "spark.sql.shuffle.partitions": 2000,
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with session_settings(spark, settings):
        counts_df = with_running_aggregates(
            df, ["group"], ["id"], {"before": prior_count("id")}
        )
        assert (
            counts_df.agg(F.count_if(F.expr("before = id DIV 2"))).first()[0] == 40_000
        )


VALUE_GENERATORS = {
    "noisy": lambda rng, time: rng.choice([None, rng.gauss(0, 1), rng.gauss(0, 1)]),
    "rising": lambda rng, time: float(time),
    "swinging": lambda rng, time: float(time if time // 100 % 2 else -time),
    "tied": lambda rng, time: rng.choice([0.0, 1.0]),
    "gapped": lambda rng, time: rng.random() if time // 150 % 2 else None,
}


@pytest.mark.parametrize("shape", VALUE_GENERATORS)
def test_prior_median_matches_reference(spark, either_path, shape):
    rows = generate_skewed_histories(VALUE_GENERATORS[shape])
    expected = [
        (*row, statistics.median(prior_values) if prior_values else None)
        for row, prior_values in with_prior_values(rows)
    ]
    df = create_local_dataframe(spark, rows, "group int, time int, value double")
    assert_rows_equal(
        with_prior_median(df, ["group"], ["time"], "value", "median"), expected
    )


@pytest.mark.parametrize(
    "shape, partitions, fan_out",
    [
        ("noisy", 1, 5),
        ("swinging", 8, 5),
        ("rising", 3, 256),
        ("tied", 1, 256),
        ("gapped", 8, 5),
    ],
)
def test_large_groups_are_split_into_bounded_runs(
    spark, monkeypatch, shape, partitions, fan_out
):
    original_whole_runs = running_median._whole_runs

    def enforce_run_size_limit(batches):
        for runs in original_whole_runs(batches):
            offsets = [
                i
                for i, is_start in enumerate(runs["_starts_run"].to_pylist())
                if is_start
            ]
            if any(
                end - start > 50
                for start, end in zip(offsets, [*offsets[1:], len(runs)])
            ):
                raise MemoryError
            yield runs

    monkeypatch.setattr(running_median, "_whole_runs", enforce_run_size_limit)
    rows = generate_skewed_histories(VALUE_GENERATORS[shape])
    expected = [
        (*row, statistics.median(prior_values) if prior_values else None)
        for row, prior_values in with_prior_values(rows)
    ]
    df = create_local_dataframe(spark, rows, "group int, time int, value double")
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        running_median.MAX_RUN_ROWS: 50,
    }
    with session_settings(spark, settings):
        medians_df = with_prior_median(
            df, ["group"], ["time"], "value", "median", fan_out
        )
        assert_rows_equal(medians_df, expected)


def test_quantiles_match_reference(spark, either_path):
    rows = generate_skewed_histories(
        lambda rng, time: rng.choice([None, 5, rng.randrange(500)])
    )
    expected = []
    for group in {row[0] for row in rows}:
        group_values = [value for key, _, value in rows if key == group]
        non_null = sorted(value for value in group_values if value is not None)
        p95 = non_null[-(-len(non_null) * 95 // 100) - 1] if non_null else None
        expected.append(
            (
                group,
                len(group_values),
                statistics.median(non_null) if non_null else None,
                p95,
            )
        )
    ranked_df = rank_values(
        create_local_dataframe(spark, rows, "group int, time int, v int"),
        ["group"],
        "v",
    )
    quantiles_df = ranked_df.groupBy("group").agg(
        count_rows(), median("v"), percentile("v", 95)
    )
    assert_rows_equal(quantiles_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_reference(spark, either_path, how):
    rows = generate_skewed_histories(lambda rng, time: 0)
    labels = {None: "null", 1: "one", 2: "two", 999: "unused"}
    expected = {
        "inner": [(*row, labels[row[0]]) for row in rows if row[0] in labels],
        "left": [(*row, labels.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in labels],
        "left_anti": [row for row in rows if row[0] not in labels],
    }
    df = create_local_dataframe(spark, rows, "key int, time int, value int")
    lookup_df = create_local_dataframe(spark, labels.items(), "key int, label string")
    assert_rows_equal(lookup_join(df, lookup_df, ["key"], how), expected[how])


def test_fits_broadcast_respects_configured_threshold(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert fits_broadcast(spark.range(10)) and not fits_broadcast(spark.range(1000))


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(20_000).withColumn(
        "key", F.greatest(F.col("id") - 19_000, F.lit(0))
    )
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), F.lit("found").alias("label")
    )
    assert largest_partition_share(lookup_join(df, lookup_df, ["key"])) < 0.35


def test_sort_distributes_equal_keys_across_partitions(spark, as_if_large):
    df = spark.range(0, 20_000, 1, 16).select(F.shiftright("id", 14).alias("key"))
    assert largest_partition_share(order_by_keys(df, ["key"])) < 0.35
    assert order_by_keys(df, []) is df


def test_file_name_order_matches_row_sort_order(spark, as_if_large, tmp_path):
    keys = [None, None, *random.Random(1).choices(range(100), k=500)]
    sorted_keys = [None, None, *sorted(keys[2:])]
    path = tmp_path / "sorted"
    write_in_key_order(
        create_local_dataframe(spark, zip(keys), "key int"), ["key"], str(path)
    )
    files = sorted(path.glob("part-*"))
    assert len(files) > 1
    assert [
        key for file in files for key in pq.read_table(file)["key"].to_pylist()
    ] == sorted_keys
    assert_rows_equal(
        read_with_row_numbers(spark, str(path), "position"), enumerate(sorted_keys, 1)
    )


def test_order_is_preserved_with_over_a_thousand_files_from_one_task(spark, tmp_path):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        write_in_key_order(
            spark.range(1003).coalesce(1), ["id"], str(tmp_path / "sorted")
        )
    files = sorted(tmp_path.glob("sorted/part-00000-*"))
    assert [pq.read_table(file)["id"][0].as_py() for file in files] == list(range(1003))
    numbered_df = read_with_row_numbers(spark, str(tmp_path / "sorted"), "position")
    assert_rows_equal(numbered_df, enumerate(range(1003), 1))


def test_order_is_preserved_with_six_digit_task_ids(spark, tmp_path):
    file_names = [
        f"part-{task_id:05d}-job-c000.snappy.parquet"
        for task_id in (3, 20_000, 100_000)
    ]
    for i, name in enumerate(file_names):
        pq.write_table(spark.range(i, i + 1).toArrow(), tmp_path / name)
    assert_rows_equal(
        read_with_row_numbers(spark, str(tmp_path), "position"),
        [(1, 0), (2, 1), (3, 2)],
    )
    padded_names = [
        zero_pad_file_names(file_names).get(name, name) for name in file_names
    ]
    assert padded_names == sorted(padded_names) != file_names


def sigma_clip_reference(values):
    inliers, iterations = values, 0
    while True:
        count, total, sum_squares = (
            len(inliers),
            sum(inliers),
            sum(v * v for v in inliers),
        )
        next_inliers = [
            v
            for v in inliers
            if (count * v - total) ** 2 <= 25 * (count * sum_squares - total**2)
        ]
        if next_inliers == inliers:
            return (
                iterations,
                count,
                len(values) - count,
                min(inliers),
                max(inliers),
                total / count,
            )
        inliers, iterations = next_inliers, iterations + 1


def test_clip_outliers_matches_reference(spark):
    rng = random.Random(1)
    groups = {
        "wide": [
            int(rng.choice([-1, 1, 1]) * rng.lognormvariate(8, 3)) for _ in range(900)
        ],
        "narrow": [int(rng.lognormvariate(3, 2)) for _ in range(900)],
        "on the boundary": [0] * 25 + [26],
        "just beyond it": [0] * 26 + [26],
        None: [3],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    clipped_df = clip_outliers(
        create_local_dataframe(spark, rows, "name string, value bigint"),
        "name",
        "value",
    )
    assert_rows_equal(
        clipped_df,
        [(name, *sigma_clip_reference(values)) for name, values in groups.items()],
    )


def test_clip_outliers_handles_many_groups(spark):
    df = spark.range(500 * 27).selectExpr(
        "id DIV 27 AS group", "if(id % 27 = 0, 26L, 0L) AS value"
    )
    assert_rows_equal(
        clip_outliers(df, "group", "value"),
        [(n, 1, 26, 1, 0, 0, 0) for n in range(500)],
    )
