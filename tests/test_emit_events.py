"""Event emission rules on a small made-up action log."""

import datetime as dt
from decimal import Decimal

from clickfold.operators.emit import emit_product_events
from clickfold.schemas import PRODUCT_DOC, SHOP_ACTION, USER_DOC


def test_emission_rules(spark):
    t = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    # made-up actions, users and catalog documents for the test
    actions = spark.createDataFrame([
        (1, t, "u1", "view", "none", 1, 1, None, None),
        (2, t, None, "view", "none", 1, 1, None, None),
        (3, t, "u1", "add", "wishlist", 1, 3, "M", None),
        (4, t, None, "remove", "cart", None, None, None, [(1, 2, Decimal("9.50"), "0")]),
        (5, t, "u1", "checkout", "cart", None, None, None, [(1, 2, Decimal("9.50"), "L"), (2, 1, None, "")]),
        (6, t, "u1", "checkout", "cart", None, None, None, []),
        (7, t, "u1", "add", "cart", 99, 1, "S", None),
        (8, t, "u1", "share", "none", 1, 1, None, None),
    ], SHOP_ACTION)
    users = spark.createDataFrame([("u1", "An", "Le", "an@example.com", "1 Street", "0900", None)], USER_DOC)
    docs = spark.createDataFrame([
        (1, "Tee", None, "Kiri", "t-shirts", "male", True, 4.0, 3, "2021-05-01", None, None, ((Decimal("9.50"),),), ["S", "M"], []),
        (2, "Cap", None, "Kiri", "hats", "unisex", True, 4.0, 3, "2021-05-01", None, None, ((Decimal("5.00"),),), [], []),
    ], PRODUCT_DOC)
    got = {r["root_id"]: r for r in emit_product_events(actions, docs, users).collect()}
    assert sorted(got) == ["1", "3", "4-0", "5-0", "5-1"]
    assert (got["1"]["action"], got["1"]["target"], got["1"]["size"]) == ("view", "none", "S")
    assert got["3"]["quantity"] == 0 and got["3"]["target"] == "wishlist"
    assert got["4-0"]["user_id"] is None and got["4-0"]["size"] == "S" and got["4-0"]["quantity"] == 2
    assert (got["5-0"]["action"], got["5-0"]["size"], got["5-1"]["size"]) == ("checkout", "L", None)
