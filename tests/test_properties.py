"""Property checks on generated rows (NULLs, ties, repeated values)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablekit.operators import ordering as od

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.sampled_from(["a", "b", "B"]))),
    min_size=0,
    max_size=40,
)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame([(k, s, i) for i, (k, s) in enumerate(rows)], "k int, s string, id int")


@SLOW
@given(rows=ROWS, size=st.integers(1, 7))
def test_keyset_pages_walk_the_same_rows_as_offset_pages(spark, rows, size):
    df = _frame(spark, rows)
    order = [("k", "desc"), "s", "id"]
    walked, cursor = [], None
    while True:
        page = [tuple(r) for r in od.page_after(df.select("k", "s", "id"), order, cursor, size).orderBy("n").select("k", "s", "id").collect()]
        if not page:
            break
        walked += page
        cursor = dict(zip(["k", "s", "id"], page[-1]))
    everything = [tuple(r) for r in od.sort(df, order).select("k", "s", "id").collect()]
    assert walked == everything


@SLOW
@given(rows=ROWS)
def test_positions_follow_the_sorted_order(spark, rows):
    df = _frame(spark, rows)
    order = ["s", ("k", "desc"), "id"]
    got = [r["id"] for r in od.global_positions(df, order, ranges=3).orderBy("pos").collect()]
    want = [r["id"] for r in od.sort(df, order).collect()]
    assert got == want
    positions = sorted(r["pos"] for r in od.global_positions(df, order, ranges=3).collect())
    assert positions == list(range(1, len(rows) + 1))
