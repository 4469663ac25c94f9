"""Operator semantics on a few parcels, shelves and returns of a shop, worked by hand."""

from pyspark.sql import functions as F

from millrace.operators.ranking import attach_positions, rank_by_value, top_per_group
from millrace.operators.relational import cogroup_lists, multiset_difference, subtract_rows


def _parcels(spark):
    return spark.createDataFrame([(11, "north", 3), (12, "north", 8), (13, "harbour", 2), (14, None, 5)],
                                 "parcel int, depot string, kilos int")


def _vans(spark):
    return spark.createDataFrame([("north", "V1"), ("north", "V2"), ("airport", "V3"), (None, "V4")], "depot string, van string")


def test_joins_pair_each_parcel_with_each_van_of_its_depot(spark):
    parcels, vans = _parcels(spark), _vans(spark)
    counts = {how: parcels.join(vans, "depot", how).count() for how in ("inner", "left", "right", "full", "left_anti")}
    assert counts == {"inner": 4, "left": 6, "right": 6, "full": 8, "left_anti": 2}


def test_subtracting_rows_keeps_repeats_and_matches_nulls(spark):
    shelf = spark.createDataFrame([("mug", 4), ("mug", 4), ("jug", None), ("pan", 1)], "item string, row int")
    sold = spark.createDataFrame([("jug", None), ("pan", 2)], "item string, row int")
    assert sorted((r.item, r.row) for r in subtract_rows(shelf, sold).collect()) == [("mug", 4), ("mug", 4), ("pan", 1)]
    assert shelf.subtract(sold).count() == 2


def test_cogrouped_returns_and_refunds(spark):
    returns = spark.createDataFrame([(501, "scratched"), (502, "late"), (502, "wrong size")], "order_id int, note string")
    refunds = spark.createDataFrame([(502, "card"), (503, "voucher")], "order_id int, note string")
    rows = cogroup_lists(returns, refunds, "order_id", "note", "note", "reasons", "ways", ["note"]).collect()
    assert {r.order_id: (sorted(r.reasons), list(r.ways)) for r in rows} == {
        501: (["scratched"], []), 502: (["late", "wrong size"], ["card"]), 503: ([], ["voucher"])}


def test_counts_sums_means_and_sets_by_depot(spark):
    rows = _parcels(spark).groupBy("depot").agg(
        F.count("*").alias("n"), F.sum("kilos").alias("total"), F.avg("kilos").alias("mean"),
        F.sort_array(F.collect_set("parcel")).alias("parcels")).collect()
    assert {r.depot: (r.n, r.total, r.mean, r.parcels) for r in rows} == {
        "north": (2, 11, 5.5, [11, 12]), "harbour": (1, 2, 2.0, [13]), None: (1, 5, 5.0, [14])}


def test_stops_are_joined_in_route_order(spark):
    stops = spark.createDataFrame([("V1", 3, "quay"), ("V1", 1, "mill"), ("V2", 2, "fair"), ("V1", 2, "park")], "van string, nth int, stop string")
    route = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("nth", "stop"))), lambda s: s["stop"]), ">")
    assert dict(stops.groupBy("van").agg(route).collect()) == {"V1": "mill>park>quay", "V2": "fair"}


def test_the_heaviest_parcel_of_each_depot_adds_up(spark):
    heaviest = _parcels(spark).groupBy("depot").agg(F.greatest(F.lit(4), F.max("kilos")).alias("kilos"))
    assert heaviest.agg(F.sum("kilos")).first()[0] == 17


def test_ties_share_ranks(spark):
    weights = [(1, 7.5), (2, 2.0), (3, 7.5), (4, 12.0), (5, 2.0), (6, 2.0), (7, 30.25)]
    rows = rank_by_value(spark.createDataFrame(weights, "id int, kilos double"), "kilos", ranges=3).collect()
    assert {r.id: (r.rank, r.dense_rank) for r in rows} == {
        2: (1, 1), 5: (1, 1), 6: (1, 1), 1: (4, 2), 3: (4, 2), 4: (6, 3), 7: (7, 4)}


def test_rank_within_groups_with_nulls_and_hot_values(spark):
    rows = [(i, "hot" if i % 3 else None, float(i % 4)) for i in range(60)] + [(100, "x", None)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = {r.id: (r.rank, r.dense_rank) for r in rank_by_value(df, "v", ["g"], descending=True, ranges=4).collect()}
    pdf = df.toPandas()
    for r in pdf.itertuples():
        if r.v != r.v:
            assert got[r.id] == (None, None)
            continue
        same = pdf[(pdf.g.isna() if r.g is None else pdf.g == r.g) & pdf.v.notna()]
        assert got[r.id] == (1 + int((same.v > r.v).sum()), 1 + int(same[same.v > r.v].v.nunique()))


def test_positions_are_a_total_order(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "a int, b int")
    placed = attach_positions(df, [F.col("a").desc(), F.col("b").asc()], ranges=4).collect()
    ordered = sorted(placed, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, 51))
    assert [(r.a, r.b) for r in ordered] == sorted(((r.a, r.b) for r in placed), key=lambda t: (-t[0], t[1]))


def test_lightest_parcels_and_top_two_weights_of_each_depot(spark):
    assert [r.parcel for r in _parcels(spark).orderBy("kilos").limit(2).collect()] == [13, 11]
    assert [r.parcel for r in _parcels(spark).orderBy(F.desc("kilos")).limit(2).collect()] == [12, 14]
    scans = spark.createDataFrame([("north", 8), ("north", 8), ("north", 6), ("north", 3), ("harbour", 2)], "depot string, kilos int")
    top = top_per_group(scans, ["depot"], [F.col("kilos").desc()], 2, dense=True).collect()
    assert sorted((r.depot, r.kilos) for r in top) == [("harbour", 2), ("north", 6), ("north", 8), ("north", 8)]


def test_shared_orders_and_differing_counts(spark):
    assert sorted(r[0] for r in spark.range(700, 706).intersect(spark.range(703, 712)).collect()) == [703, 704, 705]
    booked = spark.createDataFrame([("mug",), ("mug",), ("pan",), (None,)], "item string")
    packed = spark.createDataFrame([("mug",), ("lid",), (None,), (None,)], "item string")
    rows = multiset_difference(booked, packed, ["item"]).collect()
    assert {(r.side, r.item, r.n) for r in rows} == {
        ("source_only", "mug", 1), ("source_only", "pan", 1), ("target_only", None, 1), ("target_only", "lid", 1)}


def test_values_are_counted_without_computing_the_ranked_frame(spark):
    rows = spark.createDataFrame([(1, "a", 5.0), (2, "a", 5.0), (3, "a", 2.0), (4, None, 2.0), (5, "b", None)], "id int, g string, v double")
    costly = rows.withColumn("seen", F.lit(True)).where(F.raise_error(F.lit("computed to count its values")).isNull())
    rank_by_value(costly, "v", ["g"], counted=rows)  # lazy: only the counts are taken now
    wider = rows.withColumn("twice", F.col("v") * 2)
    for group in ([], ["g"]):
        plain, saved = (rank_by_value(wider, "v", group, descending=True, counted=c).collect() for c in (None, rows))
        assert sorted(plain, key=lambda r: r.id) == sorted(saved, key=lambda r: r.id)


def test_positions_start_anew_in_groups_that_span_ranges(spark):
    rows = [(g, i, i % 3 + 1) for g, n in ((None, 5), ("a", 70), ("b", 1), ("c", 24)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, kilos int").repartition(3)
    placed = attach_positions(
        df, [F.col("g").asc_nulls_first(), F.col("i").asc()], weight="kilos", weighted_position="kilo", ranges=6, group=["g"]
    ).collect()
    assert len(placed) == len(rows)
    for r in placed:
        assert (r.position, r.kilo) == (r.i + 1, 1 + sum(i % 3 + 1 for i in range(r.i)))


def test_ranks_within_groups_need_no_join_by_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "g string, v double")
    plan = rank_by_value(df, "v", ["g"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashJoin") + plan.count("MergeJoin") == 2  # the rows before each range, and the ranks to the rows
