"""Schema inference over whole collections, on made-up documents."""

from pyspark.sql import functions as F

from rowhouse.plans import landing
from rowhouse.sources import inference


def inferred(spark, payloads):
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string").repartition(3)
    found = inference.infer_fields(rows).collect()
    return rows, found, {r.path: (r.types, r.column_type, r.n_documents, r.n_null) for r in found}


def test_rare_fields_and_conflicts_are_found(spark):
    payloads = ['{"a": 1, "b": {"c": "x"}}'] * 50 + [
        '{"a": 1.0, "b": {"c": null, "d": [1, null, {"e": true}]}}',
        '{"a": 9223372036854775808, "b": null}',
        '{"A": "upper", "a": 1, "a": null}',
        '{"last": "only here"}',
        '{"mixed": 1}', '{"mixed": "1"}', '{"none": null}', '{"b.c": "dotted"}',
        "[1]", "{", "", None, '{"n": NaN}', "{'q': 1}", '{"a": 1} {"a": 2}',
    ]
    rows, found, fields = inferred(spark, payloads)
    assert fields == {
        "a": (["double", "integer"], "double", 52, 1),
        "A": (["string"], "string", 1, 0),
        "b": (["object"], "object", 51, 1),
        "b.c": (["string"], "string", 51, 1),
        "b.d": (["array"], "array", 1, 0),
        "b.d[]": (["integer", "object"], "string", 1, 1),
        "b.d[].e": (["boolean"], "boolean", 1, 0),
        "last": (["string"], "string", 1, 0),
        "mixed": (["integer", "string"], "string", 2, 0),
        "none": ([], "string", 0, 1),
    }
    loaded = inference.load_documents(rows, inference.collection_schema(found))
    assert loaded.count() == 58
    one = loaded.where("document.b.d IS NOT NULL").select("document.*").first()
    assert one.a_2 == 1.0 and one.b.d == ["1", None, '{"e":true}']
    assert loaded.where("document.last = 'only here'").count() == 1


def test_numbers_and_odd_names(spark, tmp_path):
    long = "1" * 900
    payloads = [f'{{"n": {long}, "": 1, "x": -9223372036854775808, "e": 1e2, "o": {{}}, "l": []}}', '{"X": 1, "x_2": 2}']
    rows, found, fields = inferred(spark, payloads)
    assert {path: kinds[1] for path, kinds in fields.items()} == {
        "n": "double", "": "integer", "x": "integer", "e": "double", "o": "object", "l": "array", "X": "integer", "x_2": "integer"
    }
    loaded = inference.load_documents(rows, inference.collection_schema(found))
    loaded.write.parquet(str(tmp_path / "table"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 2


def test_no_documents(spark):
    rows, found, fields = inferred(spark, ["x", None])
    assert fields == {} and inference.load_documents(rows, inference.collection_schema(found)).isEmpty()


def test_landed_documents_are_loaded(spark, odd_dir, tmp_path):
    fields = landing.infer_collection_schema(spark, odd_dir, str(tmp_path)).collect()
    stored = spark.read.parquet(f"{tmp_path}/documents")
    code = next(r for r in fields if r.path == "Mã_tin")
    assert stored.where(F.col("document.`Mã_tin`").isNotNull()).count() == code.n_documents > 0
    assert len(fields) == len({r.path for r in fields})
