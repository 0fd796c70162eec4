"""Judging links against a module's kept authors, compared with offering them one by one."""

import random

import pandas as pd

from relwright.streaming.links import judge


def one_by_one(rows, cap):
    linked, out = [], []
    for seq, author, module, author_ok, module_ok in sorted(rows):
        reason = (
            "module_full" if len(linked) >= cap else "null_key" if author is None or module is None
            else "author_unknown" if not author_ok else "module_unknown" if not module_ok
            else "duplicate_key" if author in linked else None)
        if reason is None:
            linked.append(author)
        out.append((seq, reason is None, reason))
    return out, linked


def test_any_batches():
    rng = random.Random(4)
    for _ in range(300):
        module, cap = rng.choice(["m", "m", "m", None]), rng.randint(1, 4)
        known = rng.random() < 0.9 and module is not None
        rows = []
        for seq in range(rng.randint(1, 25)):
            author = rng.choice([None, *range(7)])
            rows.append((seq, author, module, author not in (None, 3), known))
        cuts = sorted(rng.sample(range(len(rows) + 1), min(2, len(rows))))
        got, linked = [], []
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            if a < b:
                part = rng.sample(rows[a:b], b - a)
                frame = pd.DataFrame(part, columns=["link_seq", "amaid", "amnumber", "author_ok", "module_ok"])
                judged, linked = judge(frame.astype({"amaid": "Float64" if rng.random() < 0.5 else "Int64"}), linked, cap)
                got += zip(judged["link_seq"], judged["accepted"], judged["reason"])
        assert (got, linked) == one_by_one(rows, cap)
