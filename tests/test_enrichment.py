from keyflow.plans.purchases import enrich_as_of, enrich_snapshot
from records import log


def _rows(df):
    return sorted((r.user, r.value) for r in df.collect())


def _case(spark, city):
    profiles = log(spark, [("John", city, 0, 0, 0)], topic="profiles")
    purchases = log(spark, [("John", "1234", 0, 0, 1)], topic="purchases")
    return purchases, profiles


def test_match_in_both_modes(spark):
    for enrich in (enrich_as_of, enrich_snapshot):
        left = enrich(*_case(spark, "Warsaw"))
        assert _rows(left) == [("John", "1234 -> Warsaw")]
        assert _rows(left.where("matched")) == [("John", "1234 -> Warsaw")]


def test_deleted_user_in_both_modes(spark):
    for enrich in (enrich_as_of, enrich_snapshot):
        left = enrich(*_case(spark, None))
        assert _rows(left) == [("John", "1234 -> null")]
        assert _rows(left.where("matched")) == []


def test_as_of_and_snapshot_differ_over_time(spark):
    # seconds give arrival order; at equal time the profile update goes first
    profiles = log(spark, [("a", "Rome", 0, 10, 1), ("a", None, 0, 11, 3), ("a", "Oslo", 0, 12, 5),
                           (None, "Nowhere", 0, 13, 6)], topic="profiles")
    purchases = log(spark, [("a", "p0", 0, 0, 0), ("a", "p1", 0, 1, 2), ("a", "p2", 0, 2, 4),
                            ("a", "p3", 0, 3, 5), ("b", "p4", 0, 4, 6), (None, "p5", 0, 5, 7),
                            ("a", None, 0, 6, 8), ("a", "p1", 0, 1, 2)], topic="purchases")
    as_of = {r.purchase_offset: (r.value, r.matched) for r in enrich_as_of(purchases, profiles).collect()}
    assert as_of == {0: ("p0 -> null", False), 1: ("p1 -> Rome", True), 2: ("p2 -> null", False),
                     3: ("p3 -> Oslo", True), 4: ("p4 -> null", False)}
    snap = {r.purchase_offset: r.value for r in enrich_snapshot(purchases, profiles).collect()}
    assert snap == {0: "p0 -> Oslo", 1: "p1 -> Oslo", 2: "p2 -> Oslo", 3: "p3 -> Oslo", 4: "p4 -> null"}


def test_empty_city_counts_as_found(spark):
    profiles = log(spark, [("a", "", 0, 0, 0)], topic="profiles")
    purchases = log(spark, [("a", "p", 0, 0, 1)], topic="purchases")
    rows = enrich_as_of(purchases, profiles).collect()
    assert [(r.value, r.matched) for r in rows] == [("p -> ", True)]
