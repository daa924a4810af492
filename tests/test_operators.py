"""Unit tests of the reusable operators on small invented frames, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.functions import text
from cohortkit.operators import aggregates as A
from cohortkit.operators import filters as FL
from cohortkit.operators import joins as J
from cohortkit.operators.spine import label_spine, months_from, spine_dates
from cohortkit.operators.windows import forward_fill

TS = dt.datetime


def test_filters(spark):
    df = spark.createDataFrame([
        (1, 1, None, TS(2015, 11, 1)), (2, 1, TS(2016, 1, 1), TS(2015, 11, 30, 23, 59)),
        (3, None, None, TS(2015, 12, 1)), (4, 2, None, None),
    ], "id int, status int, deleted_at timestamp_ntz, created_at timestamp_ntz")
    assert [r.id for r in FL.filter_status(df, "status", 1).orderBy("id").collect()] == [1, 2]
    assert [r.id for r in FL.filter_live(df, ["deleted_at"], ["status"]).orderBy("id").collect()] == [1, 4]
    assert [r.id for r in FL.filter_cohort(df, "created_at", "2015/11").orderBy("id").collect()] == [1, 2]
    assert [r.id for r in FL.filter_cohort(df, "created_at", None, ids=[3, 4], id_col="id").collect()] == [3, 4]
    assert FL.cohort_bounds("2015/12") == (TS(2015, 12, 1), TS(2016, 1, 1))


def test_configuration_flags_are_substring_tests(spark):
    df = spark.createDataFrame([("importtype=10",), ("ImportType=2;IsInvoiceDownload=TRUE",), (None,),
                                ("importtype=0",), ("",)], "c string")
    got = [(r.i, r.d) for r in df.select(text.import_enabled("c").alias("i"),
                                         text.invoice_download("c").alias("d")).collect()]
    assert got == [(True, False), (True, True), (False, False), (False, False), (False, False)]


def test_spine_join_fill_and_total(spark):
    spine = spark.createDataFrame([("a", "m1"), ("a", "m2")], "cohort string, month string")
    measures = spark.createDataFrame([("a", "m1", 3, None), ("a", "m9", 4, 1)], "cohort string, month string, x long, y long")
    j = J.fill_and_total(spine.join(measures, ["cohort", "month"], "left"), ["x", "y"])
    assert sorted(map(tuple, j.collect())) == [("a", "m1", 3, 0, 3), ("a", "m2", 0, 0, 0)]


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2)], "g string, v int")
    assert A.earliest(df, "v").first()[0] == 1
    cells = spark.createDataFrame([("c", 1, 10, 5), ("c", 1, 2, 7), ("c", 2, 0, 1)],
                                  "cohort string, row_count long, age int, value long")
    p = A.pivot_by_age(cells, ["cohort", "row_count"])
    assert p.columns == ["cohort", "row_count", "0", "2", "10"]
    fixed = A.pivot_by_age(cells, ["cohort"], ages=[0, 1])
    assert fixed.columns == ["cohort", "0", "1"] and fixed.first()["1"] is None
    empty = A.pivot_by_age(cells.where("false"), ["cohort"])
    assert empty.columns == ["cohort"] and empty.count() == 0


def test_spine_per_row_and_labels(spark):
    b = spark.createDataFrame([("x", TS(2017, 11, 30), TS(2018, 1, 2)), ("y", TS(2018, 3, 1), TS(2018, 1, 1)),
                               ("z", None, TS(2018, 1, 1))], "who string, start timestamp_ntz, end timestamp_ntz")
    rows = sorted(map(tuple, months_from(b).collect()))
    assert rows == [("x", 0, dt.date(2017, 11, 1)), ("x", 1, dt.date(2017, 12, 1)), ("x", 2, dt.date(2018, 1, 1))]
    tri = label_spine(spine_dates(b.where("who = 'x'").drop("who"))).collect()
    assert len(tri) == 6 and ("2017/12", "2018/01", 1) in [tuple(r) for r in tri]


def test_forward_fill_carries_last_value(spark):
    df = spark.createDataFrame([("s", 0, "2017"), ("s", 1, None), ("s", 2, "2018"), ("s", 3, None), ("t", 0, None)],
                               "sheet string, i int, y string")
    got = sorted(map(tuple, forward_fill(df, "y", ["sheet"], ["i"], "f").select("sheet", "i", "f").collect()),
                 key=lambda r: (r[0], r[1]))
    assert got == [("s", 0, "2017"), ("s", 1, "2017"), ("s", 2, "2018"), ("s", 3, "2018"), ("t", 0, None)]


def test_cohort_cells_drop_months_before_entry_and_null_entries(spark):
    from cohortkit.plans.cohorts import joined_since_entry
    from cohortkit.sources.tables import SCHEMAS
    # Made-up contracts: one active with an entry date, one active without, one cancelled.
    c = spark.createDataFrame([(1, "a", 1, TS(2016, 3, 31), "x"), (2, "b", 1, None, "x"),
                               (3, "c", 2, TS(2016, 1, 1), "x")], SCHEMAS["contracts"])
    m = spark.createDataFrame([(1, 1, dt.date(2016, 2, 1), 5), (2, 1, dt.date(2016, 3, 1), 6),
                               (3, 1, dt.date(2016, 3, 1), 6), (4, 2, dt.date(2016, 3, 1), 1),
                               (5, 3, dt.date(2016, 3, 1), 1)], SCHEMAS["contract_months"])
    j = joined_since_entry(c, m)
    assert sorted(r.quantity for r in j.collect()) == [6, 6]
    assert j.select(F.max("age")).first()[0] == 0
