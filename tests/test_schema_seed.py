"""Schema inference from a seed message in both layouts."""

import json

import pyarrow.parquet as pq

from tramline.operators.schema import leaf_paths, seed_schema


def test_seed_one_line_and_pretty_printed_agree(spark, sf001, scratch):
    value = next(v for v in pq.read_table(f"{sf001}/change_topic.parquet").column("value").to_pylist() if v is not None)
    doc = json.loads(value)
    with open(f"{scratch}/one_line.json", "w") as fh:
        fh.write(json.dumps(doc) + "\n")
    with open(f"{scratch}/pretty.json", "w") as fh:
        fh.write(json.dumps(doc, indent=2) + "\n")
    flat = seed_schema(spark, f"{scratch}/one_line.json")
    pretty = seed_schema(spark, f"{scratch}/pretty.json")
    assert flat == pretty
    paths = {tuple(p) for p, _ in leaf_paths(flat)}
    assert ("payload", "after", "record_id") in paths or ("payload", "before") in paths
    assert ("payload", "op") in paths
