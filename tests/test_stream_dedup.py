import pandas as pd

from rillet.streaming.dedup import STEP_INPUT, expire_keys


def test_one_call_serves_many_keys_however_their_rows_are_cut():
    # Made-up views: "a" has a live view from before, "b" expires by arrival, "c" has no new view.
    rows = pd.DataFrame([("a", 1, 0, 500, 500, None, 100, 100), ("a", 4, 1, 1200, 1200, 900, 100, 100),
                         ("b", 2, 0, 600, 600, None, None, None), ("b", 3, 0, 700, 700, 500, None, None),
                         ("b", 5, 2, 1700, 1700, 1100, None, None), ("c", None, None, None, None, None, 50, 60)],
                        columns=STEP_INPUT)
    want = [("kept", 4, "a"), ("live", None, "a"), ("kept", 2, "b"), ("kept", 5, "b"), ("live", None, "b"), ("live", None, "c")]
    for cut in range(len(rows) + 1):
        steps = pd.concat(expire_keys(iter([rows[:cut], rows[cut:]]), 1000))
        found = [(kind, None if pd.isna(seq) else seq, key) for kind, seq, key in zip(steps["kind"], steps["seq"], steps["key"])]
        assert found == want
        live = steps[steps["kind"] == "live"]
        assert list(zip(live["r_event"], live["r_arrival"])) == [(1200, 1200), (1700, 1700), (50, 60)]
