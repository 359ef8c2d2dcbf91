"""Python literal restore is an exact round trip on generated values."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelake.functions.literals import restore_literal

# Text from the Basic Multilingual Plane without surrogates, mixed with the characters Python
# escapes and the keywords that must stay text inside strings.
TEXT = st.lists(st.one_of(
    st.characters(max_codepoint=0xFFFF, blacklist_categories=("Cs",)),
    st.sampled_from(["'", '"', "\\", "\n", "\t", "\r", "\x00", "\xa0", "None", "True", "False"]),
), max_size=8).map("".join)
GRID = st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), TEXT), max_size=4)), max_size=4)
REMARKS = st.lists(st.fixed_dictionaries({"label": st.one_of(st.none(), TEXT),
                                          "checked": st.one_of(st.none(), st.booleans())}), max_size=3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(grids=st.lists(GRID, min_size=1, max_size=25), remarks=st.lists(REMARKS, min_size=1, max_size=25))
def test_repr_restores_exactly(spark, grids, remarks):
    rows = [(i, repr(g), None) for i, g in enumerate(grids)] + [(-i - 1, None, repr(r)) for i, r in enumerate(remarks)]
    df = spark.createDataFrame(rows, "i int, g string, r string")
    out = df.select(
        "i",
        restore_literal("g", "array<array<string>>").alias("g"),
        restore_literal("r", "array<struct<label:string,checked:boolean>>").alias("r"),
    ).orderBy(F.col("i")).collect()
    got = {r.i: (r.g, None if r.r is None else [x.asDict() for x in r.r]) for r in out}
    for i, g in enumerate(grids):
        assert got[i][0] == g
    for i, r in enumerate(remarks):
        assert got[-i - 1][1] == r
