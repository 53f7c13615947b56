"""History and index repair from the catalog change stream, in one run and in several."""

import os
import random

import pytest

from forkline.operators.history import VERSION_COLUMNS, restaurant_versions
from forkline.sources.tables import read_table
from forkline.streaming.catalog import restaurant_history, search_index_repair


def versions(rows):
    """One pass over the rows of each restaurant in offset order."""
    out, last = {}, {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        open_version, number = last.get(r["id"], (None, 0))
        values = {c: r[c] for c in VERSION_COLUMNS}
        if r["deleted"]:
            if open_version:
                open_version["to_offset"] = r["offset"]
            last[r["id"]] = (None, number)
            continue
        changed = sorted(c for c in VERSION_COLUMNS if open_version and open_version[c] != values[c]) if open_version else None
        if changed == []:
            continue
        if open_version:
            open_version["to_offset"] = r["offset"]
        new = {"id": r["id"], "version": number + 1, "from_offset": r["offset"], "to_offset": None, "changed": changed, **values}
        out[r["id"], number + 1], last[r["id"]] = new, (new, number + 1)
    return out


@pytest.mark.parametrize("chunk", [3, 1 << 20])
def test_versions_equal_one_pass_for_any_chunk(spark, chunk):
    rng = random.Random(chunk)
    base = dict(name="a", latitude=1.0, longitude=None, address="x", opening_time="09:00:00", closing_time=None, media_url="",
                max_slots=1, owner_id=1, owner_name="o", sponsor_tier=0)
    rows = []
    for offset in rng.sample(range(200), 120):
        gone = rng.random() < 0.2
        values = dict(base, name=rng.choice("ab"), media_url=rng.choice(["", None]), max_slots=rng.choice([1, 1, 2]))
        rows.append(dict(id=rng.choice([1, 1, 1, 2, 3]), offset=offset, deleted=gone, **({c: None for c in base} if gone else values)))
    schema = ("id long, offset long, deleted boolean, name string, latitude double, longitude double, address string, opening_time string, "
              "closing_time string, media_url string, max_slots int, owner_id long, owner_name string, sponsor_tier int")
    found = restaurant_versions(spark.createDataFrame(rows, schema), chunk).collect()
    assert {(r["id"], r["version"]): r.asDict() for r in found} == versions(rows)
