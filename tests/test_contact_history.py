"""Contact data over time, landed at once and in batches. Names and addresses are made up for the tests."""

import datetime as dt
import random
from collections import Counter

from clickfold.operators.contact_history import contact_rows, periods, update_history
from clickfold.schemas import ENTITY_SCHEMAS

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_batches_with_late_rows_give_the_same_history(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        user = rng.choice(["busy", "busy", None, *(f"u{n}" for n in range(30))])
        mail = rng.choice(["a@x.example", "A@x.example ", None] if user != "u3" else ["same@x.example"])
        moved = rng.choice(["Elm Road 1", "Oak Road 2"]) if rng.random() < 0.1 else "Elm Road 1"
        values = {"root_id": f"e{i:03}", "root_tstamp": START + dt.timedelta(hours=rng.randint(0, 400)), "user_id": user,
                  "user_name": "Ada", "email": mail, "address": moved}
        rows.append(tuple(values.get(c) for c in ENTITY_SCHEMAS["user_entity"].names))
    at_once = Counter(map(tuple, periods(contact_rows(spark.createDataFrame(rows + rows[:50], ENTITY_SCHEMAS["user_entity"]))).collect()))
    rng.shuffle(rows)
    for batch in (rows[:500], rows[500:505], rows[505:505], rows[505:], rows[:20]):
        stored = update_history(spark, spark.createDataFrame(batch, ENTITY_SCHEMAS["user_entity"]), str(tmp_path / "history"), buckets=4)
    assert Counter(map(tuple, stored.select("user_id", "user_name", "user_last_name", "email", "address", "phone", "valid_from", "valid_to").collect())) == at_once
    assert sum(r[0] == "u3" for r in at_once) >= 1 and len(at_once) > 100


def test_a_row_that_confirms_the_history_changes_no_file(spark, tmp_path):
    def landed(*hours):
        rows = [{"root_id": f"e{h}", "root_tstamp": START + dt.timedelta(hours=h), "user_id": "u", "email": "a@x.example"} for h in hours]
        return spark.createDataFrame([tuple(r.get(c) for c in ENTITY_SCHEMAS["user_entity"].names) for r in rows], ENTITY_SCHEMAS["user_entity"])

    update_history(spark, landed(1, 50), str(tmp_path / "h"))
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "h/history").rglob("*.parquet")}
    assert update_history(spark, landed(30, 90), str(tmp_path / "h")).count() == 1
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "h/history").rglob("*.parquet")}
    assert update_history(spark, landed(0), str(tmp_path / "h")).first()["valid_from"].astimezone(dt.timezone.utc) == START
