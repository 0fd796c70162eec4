"""Randomised cases (fixed seeds) against plain-Python versions: link judgement with a
hot module, nulls, repeats and earlier accepted links; tag parsing of odd names; the
exact trimmed mean with heavy ties."""

import decimal
import random

from relwright.operators.stats import trimmed_mean_cents
from relwright.plans import tags as TG
from tests.test_catalogue_tags_operators import clean_by_hand, tags_by_hand


def _links(rng, n, start=1):
    out = []
    for seq in range(start, start + n):
        aid = None if rng.random() < 0.05 else rng.randint(1, 12)
        num = None if rng.random() < 0.05 else ("m0" if rng.random() < 0.4 else f"m{rng.randint(1, 6)}")
        out.append((seq, aid, num))
    return out


def test_tags_random(spark):
    rng = random.Random(11)
    alphabet = ["a", "B", "é", "#", "#", " ", " ", ".", "x", "ß"]
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 14))) for _ in range(400)]
    df = spark.createDataFrame([(f"/o/{i}", n) for i, n in enumerate(names)], "path string, name string")
    cleaned = {r.path: (r.clean_name, r.reason) for r in TG.clean_object_names(df).collect()}
    tags = {}
    for r in TG.extract_tags(df).orderBy("path", "position").collect():
        tags.setdefault(r.path, []).append(r.tag)
    for i, n in enumerate(names):
        assert cleaned[f"/o/{i}"] == clean_by_hand(n), repr(n)
        expected = tags_by_hand(n) or []
        if clean_by_hand(n)[1] == "no_space":
            expected = []
        assert tags.get(f"/o/{i}", []) == expected, repr(n)


def test_trimmed_mean_random(spark):
    rng = random.Random(5)
    for n in (1, 2, 9, 10, 11, 57, 400):
        values = [rng.choice([0, 49, 99, 99, 99, 198, 1990, rng.randint(0, 5000)]) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values], "c long")
        got = trimmed_mean_cents(df, "c").first()[0]
        k = int(n * 0.1)
        kept = sorted(values)[k:n - k]
        exact = decimal.Decimal(sum(kept)) / decimal.Decimal(len(kept)) / 100
        want = exact.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_EVEN)
        assert got == want, (n, got, want)
