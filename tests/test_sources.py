"""Document source with a nested schema."""

import json

from clickfold.operators.catalog import product_entities
from clickfold.sources.documents import read_documents


def test_json_documents_flatten(spark, tmp_path):
    # made-up catalog documents for the test, one with missing nested levels
    docs = [
        {"id": 1, "name": "Tee", "brandName": "Kiri", "category": "t-shirts", "gender": "male", "isInStock": True,
         "rating": 4.2, "totalReviewCount": 3, "productionDate": "2021-05-01T00:00:00.000Z",
         "price": {"current": {"value": 12.5}}, "availableSizes": ["S", "M"]},
        {"id": 2, "name": "Cap", "price": None, "availableSizes": [], "productionDate": "unknown"},
    ]
    path = tmp_path / "docs.json"
    path.write_text("\n".join(json.dumps(d) for d in docs))
    rows = {r["product_id"]: r for r in product_entities(read_documents(spark, str(path))).collect()}
    assert float(rows[1]["price"]) == 12.5 and rows[1]["size"] == "S" and rows[1]["production_date"] == "2021-05-01"
    assert rows[2]["price"] is None and rows[2]["size"] is None and rows[2]["production_date"] == "unknown"
