"""Test operators against brute-force results, with and without hot key splitting."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    spark_partition_id,
    timestamp_micros,
)

from tellerlake.fraud.identity import find_duplicate_candidates
from tellerlake.functions.clock import MINUTE, SECOND
from tellerlake.operators.as_of import AsOfJoin
from tellerlake.operators.graph import (
    connected_components,
    connected_components_from_edges,
    find_nearest_seeds,
)
from tellerlake.operators.latest import get_latest_records
from tellerlake.operators.point_in_time import point_in_time_join
from tellerlake.operators.ranks import (
    ceil_div,
    log_bucket,
    take_lowest_per_group,
    values_at_ranks,
    with_rank,
)
from tellerlake.operators.similarity import generate_candidate_pairs, find_fuzzy_matches
from tellerlake.operators.skew import HOT_KEY_ROWS, HotKeys, salted_join
from tellerlake.operators.timeline import RunningAggregate, Timeline
from tellerlake.schemas import CUSTOMERS, DIM_ACCOUNT
from tests.building import (
    assert_rows,
    at,
    count_row_occurrences,
    make_df,
    get_query_plan,
    collect_records,
)

ENTRY_COLUMNS = {"id": "bigint", "key": "bigint", "at": "bigint", "value": "bigint"}
NO_HOT_KEYS = HotKeys(("key",))
MEMBERSHIP_COLUMNS = {"node": "bigint", "group": "string"}


@pytest.fixture(scope="module")
def entries():
    """Return rows for a hot key, a null key and low-volume keys, with many duplicate timestamps."""
    rng = random.Random(1)
    keys = [1] * 40 + [None] * 6 + list(range(2, 12)) * 2
    return [
        (n, key, rng.randint(-6, 12) * 5 * MINUTE, rng.randint(0, 9))
        for n, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, entries):
    return make_df(spark, ENTRY_COLUMNS, "id key at value", entries)


@pytest.fixture(scope="module")
def hot(spark, entries):
    """Return the hot keys detected in ``entries``: key 1 and the null key."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "3")
    hot_keys = HotKeys.find(
        make_df(session, ENTRY_COLUMNS, "id key at value", entries), "key"
    )
    assert len(hot_keys.sizes) == 2
    return hot_keys


@pytest.fixture(params=["whole keys", "slices of time", "even slices"])
def timeline(request, hot):
    hot_keys = NO_HOT_KEYS if request.param == "whole keys" else hot
    return Timeline(("key",), hot_keys, bursty=request.param == "even slices")


def test_latest_record_breaks_ties_by_code_point_with_nulls_lowest(spark):
    early, late = at("2025-01-01"), at("2025-01-02")
    versions = [
        (1, late, "a"),
        (1, early, "z"),
        (1, None, "z"),
        (2, late, "￿"),
        (2, late, "😀"),
    ]
    versions += [(3, None, None), (3, None, ""), (3, None, "")]

    landing_df = make_df(
        spark, CUSTOMERS.columns, "customer_id updated_at first_name", versions
    )

    assert_rows(
        get_latest_records(landing_df, CUSTOMERS),
        "customer_id first_name",
        [(1, "a"), (2, "😀"), (3, "")],
    )


def test_salted_join_matches_left_join(spark, rows, entries, timeline):
    names = {1: "busy", 2: "quiet"}
    lookup_df = make_df(
        spark,
        {"key": "bigint", "name": "string"},
        "key name",
        [*names.items(), (None, "null")],
    )

    joined = salted_join(rows, lookup_df, timeline.hot, ["id"])

    assert_rows(joined, "id name", [(n, names.get(key)) for n, key, _, _ in entries])


def test_running_totals(rows, entries, timeline):
    aggregates = {"total": RunningAggregate(F.sum, col("value"))}

    totals = timeline.running(rows, col("at"), aggregates, ties=["id"])

    expected = [
        (n, sum(v for m, k, t, v in entries if k == key and (t, m) <= (time, n)))
        for n, key, time, _ in entries
    ]
    assert_rows(totals, "id total", expected)


@pytest.mark.parametrize("exclusive", [False, True])
def test_trailing_sums(rows, entries, timeline, exclusive):
    window_size = 15 * MINUTE

    sums = timeline.trailing(
        rows, col("at"), window_size, {"sum": col("value")}, exclusive
    )

    expected = [
        (
            n,
            sum(
                v
                for _, k, t, v in entries
                if k == key and time - window_size <= t <= time - exclusive
            ),
        )
        for n, key, time, _ in entries
    ]
    assert_rows(sums.fillna(0, "sum"), "id sum", expected)


@pytest.mark.parametrize("salted", [False, True])
def test_as_of_join(spark, rows, entries, timeline, hot, salted):
    changes = [
        (1, minutes * MINUTE, f"at {minutes}") for minutes in (-10, 0, 12, 45)
    ] + [(2, 0, "only")]
    states = make_df(
        spark,
        {"key": "bigint", "since": "bigint", "state": "string"},
        "key since state",
        changes,
    )
    rows = rows.withColumn("ts", timestamp_micros("at"))
    states = states.withColumn("since", timestamp_micros("since"))

    join = AsOfJoin(timeline, crowded=hot if salted else NO_HOT_KEYS)
    joined = join.attach(rows, "ts", states, "since", ["state"])

    def get_state_as_of(key, time):
        return max(
            [(t, s) for k, t, s in changes if k == key and t <= time], default=(0, None)
        )[1]

    assert_rows(
        joined,
        "id state",
        [(n, get_state_as_of(key, time)) for n, key, time, _ in entries],
    )


@pytest.mark.parametrize(
    "spacing", [2 * SECOND, 0], ids=["over days", "in one instant"]
)
def test_hot_key_is_distributed_across_partitions(spark, spacing):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(120_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", f"id * {spacing} AS at"
    )
    timeline = Timeline.over(["key"], df.withColumn("ts", timestamp_micros("at")), "ts")

    results = [
        timeline.running(
            df, col("at"), {"value": RunningAggregate(F.sum, lit(1))}, ties=["id"]
        ),
        timeline.trailing(df, col("at"), MINUTE, {"value": lit(1)}),
        salted_join(
            df,
            session.range(9).selectExpr("id AS key", "id AS value"),
            timeline.hot,
            ["id"],
        ),
    ]

    for result in results:
        partition_stats = result.groupBy(spark_partition_id()).agg(
            F.count("*").alias("rows"), F.sum("value")
        )
        assert (
            max(partition.rows for partition in partition_stats.collect()) < 120_000 / 5
        )


@pytest.mark.parametrize("count", [3, 300], ids=["few versions", "long history"])
def test_point_in_time_join_handles_gaps_and_overlaps(spark, count):
    rng = random.Random(count)
    noon = at("2025-01-01 12:00")
    times = [noon + timedelta(minutes=minutes) for minutes in range(0, count * 5, 5)]
    starts = rng.choices(times, k=count)
    durations = [timedelta(minutes=n) for n in (0, 5, 5, 30)]
    intervals = [
        (start, f"v{n}", start + rng.choice(durations))
        for n, start in enumerate(starts)
    ]
    column_names = "effective_start_ts account_sk effective_end_ts account_id"
    versions = make_df(
        spark,
        DIM_ACCOUNT.table.columns,
        column_names,
        [(*interval, 1) for interval in intervals],
    )
    lookups = [(1, ts) for ts in times] + [(1, None), (2, noon), (None, noon)]
    df = make_df(
        spark, {"account_id": "bigint", "ts": "timestamp"}, "account_id ts", lookups
    )

    joined = point_in_time_join(
        df, "ts", versions, DIM_ACCOUNT, {}, HotKeys(("account_id",))
    )

    def get_expected_sk(account, ts):
        matches = [
            (start, key)
            for start, key, end in intervals
            if account == 1 and ts and start <= ts < end
        ]
        return max(matches)[1] if matches else None

    assert_rows(
        joined,
        "account_id ts account_sk",
        [(*row, get_expected_sk(*row)) for row in lookups],
    )
    assert re.findall("Window|Union|Join|Aggregate", get_query_plan(joined)) == [
        "Window",
        "Union",
    ]


def test_order_statistics_and_lowest_rows(rows, entries):
    by_key = defaultdict(list)
    for row_id, key, _, value in entries:
        by_key[key].append((row_id, value))
    value, row_id = col("value"), col("id")

    order_stats = values_at_ranks(
        rows, ["key"], value, floor(value / 4), lambda n: [ceil_div(n, 2), n]
    )
    lowest = take_lowest_per_group(
        rows, ["key"], row_id, log_bucket(floor(row_id / 9)), lambda n: ceil_div(n, 3)
    )

    ordered = {
        key: sorted(value for _, value in pairs) for key, pairs in by_key.items()
    }
    median_and_max = {
        key: [values[(len(values) - 1) // 2], values[-1]]
        for key, values in ordered.items()
    }
    assert {
        row["key"]: row["values"] for row in collect_records(order_stats)
    } == median_and_max
    assert_rows(
        lowest,
        "id",
        [(n,) for pairs in by_key.values() for n, _ in pairs[: (len(pairs) + 2) // 3]],
    )


def test_equal_scores_share_a_rank(rows, entries):
    expected = [
        (n, 1 + sum(other > value for *_, other in entries))
        for n, _, _, value in entries
    ]

    assert_rows(with_rank(rows, "value", "rank"), "id rank", expected)


def test_ranks_unrounded_scores_of_any_sign_and_magnitude(spark):
    scores = [
        1e300,
        2.0000002,
        2.0000001,
        2.0000001,
        1e-9,
        0.0,
        -0.0,
        -1e-9,
        -2.0000001,
        -2.0000002,
        -1e300,
    ]
    scored = make_df(
        spark, {"id": "int", "score": "double"}, "id score", enumerate(scores)
    )

    assert_rows(
        with_rank(scored, "score", "rank"),
        "id rank",
        enumerate([1, 2, 3, 3, 5, 6, 6, 8, 9, 10, 11]),
    )


def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(2)
    texts = sorted(
        {"".join(rng.choices("ab😀", k=rng.randint(0, 11))) for _ in range(250)}
    )
    df = make_df(
        spark,
        {"block": "bigint", "text": "string"},
        "block text",
        [(1, t) for t in texts * 2],
    )

    matches = count_row_occurrences(
        find_fuzzy_matches(df, "block", "text"), "text other distance"
    ).elements()

    distances = [
        (left, right, _edit_distance(left, right))
        for left, right in combinations(texts, 2)
    ]
    assert sorted((*sorted(pair), edits) for *pair, edits in matches) == [
        d for d in distances if d[2] <= 2
    ]


def test_fuzzy_matching_prunes_candidates_with_long_common_prefix(spark):
    rng = random.Random(5)
    names = {
        "x" * 30 + "".join(rng.choices("abcdef", k=rng.randint(7, 8)))
        for _ in range(2000)
    }
    df = make_df(
        spark,
        {"block": "bigint", "text": "string"},
        "block text",
        [(1, name) for name in names],
    )

    matches = find_fuzzy_matches(df, "block", "text").selectExpr(
        "least(text, other)", "greatest(text, other)"
    )

    all_pairs = df.select("text").join(
        df.selectExpr("text AS other"), expr("text < other")
    )
    assert count_row_occurrences(matches) == count_row_occurrences(
        all_pairs.filter("levenshtein(substr(text, 31), substr(other, 31)) <= 2")
    )
    assert (
        generate_candidate_pairs(df, "block", "text").distinct().count()
        < len(names) ** 2 / 20
    )


def test_common_name_pairs_are_unique_and_distributed_across_partitions(spark):
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "8",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    rows = [
        (customer_id, "No", "Name", at("2000-01-01").date())
        for customer_id in range(300)
    ]
    customers = make_df(
        session,
        CUSTOMERS.columns,
        "customer_id first_name last_name date_of_birth",
        rows,
    )

    pairs = find_duplicate_candidates(customers)

    result = collect_records(pairs.withColumn("task", spark_partition_id()))
    assert sorted(
        (row["customer_id"], row["other_customer_id"]) for row in result
    ) == list(combinations(range(300), 2))
    assert max(Counter(row["task"] for row in result).values()) < len(result) / 3


def test_connected_components_salts_hubs_of_giant_component(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "50")
    spoke_edges = session.range(5000).selectExpr("id", "4999 - id % 7")
    hub_edges = session.range(4993, 4999).selectExpr("id", "id + 1")

    components = connected_components_from_edges(spoke_edges.union(hub_edges))

    assert "_salt" in get_query_plan(components)
    assert_rows(
        components, "node component size", [(node, 0, 5000) for node in range(5000)]
    )


def test_nearest_seed_hop_counts_on_long_chain(spark):
    links = [(node, f"link {i}") for i in range(10) for node in (i, i + 1)]

    result = find_nearest_seeds(
        make_df(spark, MEMBERSHIP_COLUMNS, "node group", links),
        make_df(spark, MEMBERSHIP_COLUMNS, "node", [(0,)]),
    )

    assert_rows(result, "node hops", [(node, node) for node in range(11)])


def test_connected_components_of_long_chain_and_large_group(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    links = [(node, f"link {n}") for n in range(299) for node in chain[n : n + 2]]
    large_group = [(node, "crowd") for node in range(-20, 30)]

    components = connected_components(
        make_df(spark, MEMBERSHIP_COLUMNS, "node group", links + large_group)
    )

    expected = [(node, 100, 300) for node in chain] + [
        (node, -20, 50) for node, _ in large_group
    ]
    assert_rows(components, "node component size", expected)


def test_nearest_seed_breaks_ties_by_lowest_id(spark):
    groups = {"a": (9, 1), "b": (1, 2), "c": (2, 3, 4), "d": (4, 5), "apart": (6, 7)}
    memberships = make_df(
        spark,
        MEMBERSHIP_COLUMNS,
        "node group",
        [(n, g) for g in groups for n in groups[g]],
    )
    seeds = make_df(spark, {"node": "bigint"}, "node", [(9,), (5,), (8,)])

    expected = [
        (9, 0, 9),
        (5, 0, 5),
        (8, 0, 8),
        (1, 1, 9),
        (4, 1, 5),
        (2, 2, 5),
        (3, 2, 5),
    ]
    assert_rows(find_nearest_seeds(memberships, seeds), "node hops seed", expected)


def _edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]
