"""Stored measures after two loads of responses against a plain reading of both loads."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tradelake.plans.measure_store import load_measures, measures_in_store, stored_measures
from tradelake.plans.payloads import current_responses, tariff_measures
from tradelake.sources.tables import read_table

FIELDS = ["measure_type", "duty_expression", "geographical_area", "validity_start", "legal_base"]


def by_hand(loads):
    found, top = {}, 0
    for rows, answered in loads:
        new = {(r.code, r.country, r.measure_ref): r for r in sorted(rows, key=lambda r: r.pos) if r.measure_ref is not None}
        for key in sorted(new.keys() - found.keys(), key=lambda k: (k[0], k[1] is not None, k[1] or "", new[k].pos)):
            top += 1
            found[key] = [top]
        for key in found:
            if key in new:
                found[key] = [found[key][0], *(new[key][f] for f in FIELDS), True]
            elif key[:2] in answered:
                found[key][-1] = False
    return {(v[0], *k, *v[1:]) for k, v in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ids_survive_a_second_load(spark, tmp_path, folder):
    payloads = read_table(spark, os.path.join(data_root(), folder), "api_payloads").where("source = 'measures'")
    early = F.coalesce(F.col("fetched_at") < F.lit(datetime(2024, 1, 1)).cast("timestamp_ntz"), F.lit(False))
    store, loads = str(tmp_path / "store"), []
    for part in (payloads.where(early), payloads.where(~early)):
        load_measures(part, store)
        loads.append((tariff_measures(part).collect(), {(r.request_key, r.country) for r in current_responses(part).collect()}))
    assert {tuple(r) for r in measures_in_store(spark, store).collect()} == by_hand(loads)
    names = ("measures", "footnotes", "conditions", "responses", "rejects")
    versions = [stored_measures(spark, store, name).version() for name in names]
    load_measures(payloads.where(~early), store)
    assert [stored_measures(spark, store, name).version() for name in names] == versions
