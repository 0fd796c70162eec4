"""Authors recognised behind shortened names: built cases, and precision and recall on made-up laboratories."""

import random
from collections import Counter, defaultdict

from relwright.plans.identities import resolve_author_names

KIND = "article long, last_name string, fore_name string, who int"


def persons(spark, rows):
    found = resolve_author_names(spark.createDataFrame(rows, KIND), ["article"])
    assert found.columns == ["article", "last_name", "fore_name", "who", "person"]
    return found.collect()


def test_cases(spark):
    rows = [
        (1, "Smith", "John", 0), (1, "Lee", "Ann", 0), (2, "smith ", "J", 0), (2, "Lee", "A", 0),  # the same company
        (3, "Smith", "J", 0), (4, "Smith", "J", 0),  # alone
        (5, "Smith", "J", 0), (5, "Unknown", "X", 0), (6, "Smith", "J", 0), (6, "Unknown", "X", 0),  # one team, no full name
        (7, "Gray", "Tom", 0), (7, "Gray", "Tim", 0), (7, "Lee", "Ann", 0), (8, "Gray", "T", 0), (8, "Lee", "Ann", 0),  # fits two
        (9, "Brun", "Émile", 0), (9, "Lee", "Ann", 0), (10, "BRUN", "e", 0), (10, "Lee", "Ann", 0), (10, "Brun", "", 0), (11, None, "Z", 0),
    ]
    got = {(r.article, r.fore_name): r.person for r in persons(spark, rows)}
    assert len(got) == len(rows) - 1
    assert got[1, "John"] == got[2, "J"] and got[1, "Ann"] == got[2, "A"] == got[7, "Ann"] == got[10, "Ann"]
    assert len({got[2, "J"], got[3, "J"], got[4, "J"], got[5, "J"]}) == 4 and got[5, "J"] == got[6, "J"]
    assert got[8, "T"] not in (got[7, "Tom"], got[7, "Tim"])
    assert got[9, "Émile"] == got[10, "e"] != got[10, ""]
    assert persons(spark, [])  == []


def test_laboratories(spark):
    """400 people with few last names in 50 laboratories; a third of the articles shorten all fore names."""
    rng = random.Random(5)
    people = [(f"Last{rng.randrange(40)}", rng.choice("ABCDE") + f"name{i}") for i in range(400)]
    rows = []
    for article in range(3000):
        lab = rng.randrange(50)
        for i in rng.sample(range(lab * 8, lab * 8 + 8), rng.randint(2, 5)):
            last, fore = people[i]
            rows.append((article, last, fore[0] if article % 3 == 0 else fore, i))
    found = persons(spark, rows)
    pairs = lambda groups: sum(n * (n - 1) // 2 for n in Counter(groups).values())
    both = pairs((r.person, r.who) for r in found)
    assert both / pairs(r.person for r in found) > 0.97 and both / pairs(r.who for r in found) > 0.95
    names = defaultdict(set)
    for r in found:
        names[r.person].add((r.last_name, r.fore_name))
    assert all(len({last for last, _ in n}) == 1 and len({f for _, f in n if len(f) > 1}) <= 1 for n in names.values())


def test_scores_are_summed_where_names_meet(spark):
    """A score per pair of names is never shuffled: there are far more pairs than names."""
    plan = resolve_author_names(spark.createDataFrame([(1, "Lee", "Ann", 0)], KIND), ["article"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("[sum(weight"):plan.index("partial_sum(weight")]
