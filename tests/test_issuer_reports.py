"""Jobs over issuers, offerings and versions, each against a plain Python version on small rows made up here."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundscope.operators import changes, group_quantiles, issuer_groups, locations, name_variants, ranks, reach, seeding, successors


def test_rank_and_smallest_at_any_partitioning(spark):
    keys = random.Random(1).sample(range(-10**12, 10**12), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    draw = F.xxhash64(F.lit(5), F.col("id"))
    samples = []
    for parts in (1, 9):
        dealt = df.repartition(parts)
        got = [r.rank for r in ranks.with_rank(dealt, "id").orderBy("id").collect()]
        assert got == list(range(3000))
        samples.append({r.id for r in dealt.where(ranks.smallest(dealt, draw, 700, enough=3)).collect()})
    drawn = {r.id: r.d % 2**64 for r in df.select("id", draw.alias("d")).collect()}
    assert samples[0] == samples[1] == set(sorted(keys, key=drawn.get)[:700])
    assert df.where(ranks.smallest(df, draw, 0)).count() == 0 and df.where(ranks.smallest(df, draw, 3000)).count() == 3000


def test_injected_defects_have_exact_numbers(spark):
    rows = [(k * 3, f"name {k}" if k % 50 else None, "10", "7", "506(b)", "kept") for k in range(4010)]
    raw = spark.createDataFrame(rows + rows[:40], "row_id long, issuer_name string, total_offering_amount string, num_investors string, "
                                                  "federal_exemption string, biz_location string")
    got = {r.row_id: r for r in seeding.inject_quality_issues(raw, seed=3).collect()}
    assert {r.row_id: tuple(r) for r in seeding.inject_quality_issues(raw.repartition(7), seed=3).collect()} == {k: tuple(r) for k, r in got.items()}
    assert len(got) == 4010 and {r.biz_location for r in got.values()} == {"kept"}
    names = {k: name for k, name, *_ in rows}
    for column, mark, value, share in (("total_offering_amount", "offering_removed", None, 5), ("num_investors", "investors_zeroed", "0", 2),
                                       ("federal_exemption", "exemption_removed", None, 2)):
        assert sum(r[mark] for r in got.values()) == 4010 * share // 100
        assert all((r[column] == value) == r[mark] for r in got.values())
    renamed = {k: r for k, r in got.items() if r.donor_row_id is not None}
    assert len(renamed) == 4010 * 3 // 100
    assert all(r.issuer_name == names[r.donor_row_id if k in renamed else k] for k, r in got.items())
    early = sum(r.donor_row_id < 3 * 2005 for r in renamed.values())
    assert abs(early - 60) < 5 * (120 / 4) ** 0.5
    assert seeding.inject_quality_issues(raw.where("false")).count() == 0


def plain_groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_co_issuers_equal_union_find(spark):
    rng = random.Random(2)
    hits = [[str(a), str(a + 1)] for a in range(1000, 1100)]  # a long chain
    hits += [["7", str(n)] for n in range(2000, 2150)]  # one issuer with very many others
    hits += [[str(rng.randint(1, 400)) for _ in range(rng.randint(1, 3))] for _ in range(250)]
    hits += [None, [], [None, "", "0000000007"], ["12345678901"], ["7", "7"]]
    df = spark.createDataFrame([(h,) for h in hits + hits[:20]], "ciks array<string>")
    named = [[c.zfill(10) for c in h or [] if c] for h in hits]
    want = plain_groups([(h[0], c) for h in named if h for c in h], {c for h in named for c in h})
    size = Counter(want.values())
    got = {r.cik: (r.group_id, r.group_size) for r in issuer_groups.co_issuer_groups(df).collect()}
    assert got == {c: (g, size[g]) for c, g in want.items()}
    assert issuer_groups.co_issuer_groups(df.where("false")).count() == 0


def test_locations_equal_nested_loop(spark):
    rng = random.Random(3)
    day = dt.date(2024, 1, 1)
    rows = [(k, rng.choice(["5", "0000000005", "77", "901", None]), day + dt.timedelta(rng.randint(0, 40)),
             rng.choice([None, None, "  \t", "Tarnby, DE", " Ost, WA "])) for k in rng.sample(range(10_000), 500)]
    want = {}
    for k, cik, date, place in rows:
        stated = [(d, i, p) for i, c, d, p in rows if cik and c and c.zfill(10) == cik.zfill(10) and p and p.strip() and (d, i) <= (date, k)]
        if place and place.strip():
            want[k] = (place, k, 0)
        elif stated:
            d, i, p = max(stated)
            want[k] = (p, i, (date - d).days)
        else:
            want[k] = (None, None, None)
    df = spark.createDataFrame(rows + rows[:30], "row_id long, cik string, filing_date date, biz_location string")
    assert {r.row_id: tuple(r)[1:] for r in locations.filing_locations(df.repartition(5)).collect()} == want


def test_quantiles_equal_sort_per_group(spark):
    rng = random.Random(4)
    rows = [(2024, "Hedge Fund", 10.0), (2024, "Hedge Fund", 20.0), (2024, "Hedge Fund", 40.0), (2025, None, 7.0), (None, None, 1.0), (None, "a", None)]
    rows += [(2020, "large", float(rng.randint(1, 500))) for _ in range(3000)] + [(2021, f"t{rng.randint(0, 9)}", rng.random()) for _ in range(300)]
    groups = defaultdict(list)
    for year, kind, value in rows:
        if value is not None:
            groups[year, kind].append(value)

    def quantile(values, p):
        x, (i, part) = sorted(values), divmod(p * (len(values) - 1), 100)
        return x[i] + part / 100 * (x[min(i + 1, len(x) - 1)] - x[i])

    want = {k: (len(v), *[quantile(v, p) for p in (10, 25, 50, 75, 90)]) for k, v in groups.items()}
    assert want[2024, "Hedge Fund"][2:5] == (15.0, 20.0, 30.0)
    df = spark.createDataFrame(rows, "year int, kind string, value double").repartition(6)
    got = group_quantiles.group_quantiles(df, ("year", "kind"), "value", (10, 25, 50, 75, 90)).collect()
    assert len(got) == len(want)
    for row in got:
        assert tuple(row)[2:] == pytest.approx(want[row.year, row.kind])


def test_fund_numbers_and_successors(spark):
    names = {"ACME GROWTH II FEEDER": ("ACME GROWTH", 2), "ACME GROWTH LP": ("ACME GROWTH", 1), "II": ("II", 1), "X 12 IV": ("X 12", 4), "LP": (None, 1),
             "": (None, 1), None: (None, 1), "LP LP": ("LP", 1), "A XXI": ("A XXI", 1), "A 0012345678": ("A 0012345678", 1), "A 007": ("A", 7), "A XX LP": ("A", 20)}
    df = spark.createDataFrame([(n,) for n in names], "issuer_name_clean string")
    assert {r.issuer_name_clean: (r.family, r.fund_number) for r in successors.with_fund_number(df).collect()} == names
    day = dt.date(2024, 1, 1)
    offers = [("ACME II", day, Decimal(300)), ("ACME II", day - dt.timedelta(3), None), ("ACME", day - dt.timedelta(10), Decimal(200)), ("ACME V", day, None),
              ("ACME VI", day, Decimal(5)), ("OTHER", day, Decimal(1))]
    got = successors.successor_funds(spark.createDataFrame(offers, "issuer_name_clean string, first_filing_date date, current_offering_amount decimal(20,2)"))
    assert [tuple(r) for r in got.select("family", "fund_number", "fund_size", "previous_fund_number", "days_since_previous", "step_up").orderBy("fund_number").collect()] == [
        ("ACME", 1, 200, None, None, None), ("ACME", 2, 300, 1, 7, 1.5), ("ACME", 5, None, 2, 3, None), ("ACME", 6, 5, 5, 0, None)]


def test_issuers_reached_within_stated_error(spark):
    rng = random.Random(6)
    months = [f"2024-{m:02d}" for m in range(1, 13)]
    rows = [(rng.choice(months), str(int(rng.paretovariate(0.3)) % 20_000)) for _ in range(30_000)] + [("2024-05", None), ("2024-05", "0000000001")]
    filed = defaultdict(set)
    for month, cik in rows:
        if cik:
            filed[month].add(cik.zfill(10))
    got = reach.issuers_reached_by_period(reach.monthly_issuers(spark.createDataFrame(rows, "filing_month string, cik string"))).collect()
    assert len(got) == 78
    for r in got:
        exact = len(set().union(*[filed[m] for m in months if r.from_month <= m <= r.to_month]))
        assert abs(r.issuer_count - exact) <= max(0.05 * exact, 2)


def test_changes_bring_the_old_version_up_to_date(spark):
    schema = "id long, name string, amount decimal(20,2), quality_tier string, is_duplicate boolean"
    old = [(1, "same", None, "Clean", False), (2, "gone", Decimal(1), "Clean", False), (3, None, Decimal(2), "Clean", True), (4, "x", None, "Clean", False)]
    new = [(1, "same", None, "Clean", False), (3, "named", None, "Clean", True), (4, "x", None, "Minor Issues", True), (4, "x", None, "Clean", False), (5, "new", None, None, False)]
    before, after = (changes.one_row_per_id(spark.createDataFrame(rows, schema)) for rows in (old, new))
    found = changes.table_changes(before, after)
    assert {r.id: (r.change, r.changed_columns, r.name) for r in found.collect()} == {
        2: ("removed", [], "gone"), 3: ("changed", ["amount", "name"], "named"), 5: ("added", [], "new")}
    assert sorted(map(str, changes.apply_changes(before, found).collect())) == sorted(map(str, after.collect()))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_variants_equal_all_pairs(spark):
    rng = random.Random(7)
    names = {"SHORT", "ELDERSHAW II", "ELDERSHAW III", "ELDERSHAW IV", "SERIES 1001", "SERIES 1002", "SERIE 1001", "AB CDEFGH", "ABCDEFGH"}
    for base in ("ROWANCREST GROWTH", "ALDERSHAW INCOME II", "VANTOR EVERGREEN OPPORTUNITIES OF THE NORTH", "NETTLEWICK 12"):
        for _ in range(12):
            letters = list(base)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(letters))
                letters[at] = rng.choice(["", letters[at] + rng.choice("AEIOU"), rng.choice("BCD")])
            names.add(" ".join("".join(letters).split()))
    rows = [(k, n) for k, n in enumerate(sorted(names))] + [(500, "SERIE 1001"), (500, "SERIE 1001"), (501, None)]
    count = Counter(n for _, n in set(rows))
    numbers = lambda n: [w for w in n.split(" ") if set(w) <= set("0123456789") or set(w) <= set("IVX")]
    want = {(a, b, edits(a, b), count[a], count[b]) for a in names for b in names
            if a < b and min(len(a), len(b)) >= 8 and numbers(a) == numbers(b) and edits(a, b) <= 2}
    got = [tuple(r) for r in name_variants.name_variants(spark.createDataFrame(rows, "id long, issuer_name_clean string")).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 50
