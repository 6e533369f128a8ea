"""Shop URL parsing on odd inputs."""

from clickfold.operators import catalog


def test_normalize_odd_urls(spark):
    # made-up shop URLs covering repeated keys, bare keys, encodings and junk values
    urls = [
        ("a", "https://shop.example/shop"),
        ("b", "https://shop.example/shop?brand=Caldera+%26+Co&brand=Norrvik&stock&page=0&price=150abc"),
        ("c", "https://shop.example/shop?search=%C3%A1o+s%C6%A1+mi&page=-3&date=2023-02-30&order=price+high"),
        ("d", "https://shop.example/shop?search=%20tee%20&date=2020-10-28&price=all&page=2.5#frag"),
        ("e", "https://shop.example/shop?gender=&page=12&stock=1&price=abc"),
    ]
    df = spark.createDataFrame([(i, None, None, u) for i, u in urls],
                               "request_id string, user_id string, request_tstamp timestamp, url string")
    got = {r["request_id"]: r.asDict() for r in catalog.normalize_requests(df).collect()}
    assert got["a"]["brand"] == "all" and got["a"]["page"] == 1 and got["a"]["in_stock"] is False
    assert got["b"]["brand"] == "Norrvik" and got["b"]["in_stock"] and got["b"]["page"] == 1
    assert got["b"]["max_price"] == 150 and got["b"]["price"] == "150abc"
    assert got["c"]["search"] == "áo sơ mi" and got["c"]["page"] == -3 and got["c"]["date"] == ""
    assert got["c"]["sort_order"] == "price high"
    assert got["d"]["search"] == " tee " and got["d"]["date"] == "2020-10-28T00:00:00.000Z"
    assert got["d"]["max_price"] is None and got["d"]["page"] == 1
    assert got["e"]["gender"] == "" and got["e"]["page"] == 12 and got["e"]["in_stock"] and got["e"]["max_price"] is None


def test_ranked_lists_equal_one_request_search(spark):
    import expected
    from collections import defaultdict
    from clickfold.sources.tables import read_table

    table_dir = expected.data_dir("sf0.001")
    docs = read_table(spark, table_dir, "product_doc")
    normalized = catalog.normalize_requests(read_table(spark, table_dir, "shop_request"))
    batch = defaultdict(list)
    for r in catalog.search_catalog(normalized, docs).collect():
        batch[r["request_id"]].append((r["position"], r["product_id"]))
    for request in normalized.collect():
        alone = sorted((r["position"], r["product_id"]) for r in catalog.search_one(docs, request.asDict()).collect())
        assert alone == sorted(batch[request["request_id"]]), request["request_id"]
