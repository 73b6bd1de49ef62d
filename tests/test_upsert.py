"""Merging hour-cleaned topic readings into the stored collection."""

from __future__ import annotations

import os

import pandas as pd

from vitalclean.plans import topic_jobs as tj


def test_upsert_replaces_keys_and_keeps_the_rest(spark, data_root):
    folder = os.path.join(data_root, "odd")
    merged = tj.upsert_clean_readings(spark, folder).toPandas()
    stored = pd.read_parquet(os.path.join(folder, "stored_readings.parquet"))
    cleaned = tj.clean_topic_by_hour(spark, folder, keep=("msg_offset", "published_at")).toPandas()
    source = cleaned[cleaned["time"].notna()]
    keys = set(zip(source["id"], source["time"]))
    topic = merged[merged["origin"] == "topic"]
    kept = merged[merged["origin"] == "stored"]
    # One row per source key, and no stored document with a source key survives.
    assert len(topic) == len(keys)
    assert set(zip(topic["id"], topic["time"])) == keys
    assert not (set(zip(kept["id"], kept["time"])) & keys)
    survivors = stored[[(i, t) not in keys for i, t in zip(stored["id"], stored["time"])]]
    assert sorted(kept["doc_id"]) == sorted(survivors["doc_id"])
    assert merged["doc_id"].is_unique
    # The winner of a key is the reading of the latest-published message.
    best = source.sort_values(["published_at", "msg_offset", "pos"]).groupby(["id", "time"]).tail(1)
    got = topic.set_index(["id", "time"]).sort_index()
    want = best.set_index(["id", "time"]).sort_index()
    assert (got["temperature"].values == want["temperature"].values).all()
