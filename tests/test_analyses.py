"""Duplicate persons, demand forecasts and delivery comparison against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

from ledgerline.operators.graph import connected_groups
from ledgerline.plans import analyses, deliveries, gold
from ledgerline.plans.layers import Layers
from ledgerline.schemas import RAW, SOURCE_TABLES

from tables import data_dir


def groups(nodes, links):
    """Smallest reachable node of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(999, i) for i in range(200, 230)] + [(5, i) for i in range(300, 330)]
    links = chain + star + [(7, 7), (1, 2), (2, 1), (229, 300)]
    found = {r.node: r.group_id for r in connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    expected = groups({x for link in links for x in link}, links)
    assert found == {n: g for n, g in expected.items() if n != 7}
    assert connected_groups(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def near(a, b):
    """Whether two texts are equal or one insertion, deletion or replacement apart."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a == b or (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:])


def brute_persons(rows):
    known, links = defaultdict(list), []
    for r in rows:
        parts = [" ".join(x for x in (n or "").lower().replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if x) for n in (r.first_name, r.last_name)]
        if r.birthdate is not None and all(parts):
            known[r.birthdate].append((r.customer_id, " ".join(parts)))
    for held in known.values():
        links += [(a, b) for i, (a, x) in enumerate(held) for b, y in held[:i] if near(x, y)]
    person = groups({r.customer_id for r in rows}, links)
    ids = Counter(person.values())
    return {(c, p, ids[p]) for c, p in person.items()}


def test_persons_match_brute_force(spark):
    day, other = dt.date(1990, 1, 1), dt.date(1990, 1, 2)
    # Made-up people: chains of typing errors, white space, missing values, repeated ids.
    rows = [(1, "Ann", "Lee", day), (2, " ANN ", "Lee", day), (3, "Anne", "Lee", day), (4, "Anne", "Lees", day), (5, "Ann", "Lee", other),
            (6, "An", "n Lee", day), (7, "Zoë", "Ray", day), (8, "Zoe", "Ray", day), (9, None, "Ray", day), (10, "\t", "Ray", day),
            (11, "Bo", "Ray", None), (12, "Bo", "Ray", None), (13, "ab", "c", day), (14, "ba", "c", day), (15, "", "x", day), (7, "Bob", "Fay", other),
            (16, "Rob", "Fay", other), (17, "Ann\r\n", "\tLee", other), (18, "x" * 60, "y" * 60, day), (19, "x" * 61, "y" * 60, day), (20, "😀a", "b", day), (21, "😁a", "b", day)]
    table = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, birthdate date")
    assert {tuple(r) for r in analyses.persons(table).collect()} == brute_persons(table.collect())
    for scale in ("odd", "sf0.01"):
        dimension = gold.dim_customers_query(spark, data_dir(scale))
        found = analyses.resolve_duplicate_customers(spark, data_dir(scale)).collect()
        assert {tuple(r) for r in found} == brute_persons(dimension.collect()) and len({r.customer_id for r in found}) == len(found)


def test_forecasts_beat_last_years_mean(spark):
    layers = Layers.from_sources(spark, data_dir("sf0.01"))
    found = analyses.forecast_product_demand.over(layers).collect()
    assert len({(r.product_number, r.month) for r in found}) == len(found) and all(r.forecast_units >= 0 for r in found)
    assert {r.month for r in found} == {dt.date(y, m, 1) for y in (2025, 2026) for m in range(1, 13)}
    sold = Counter()
    for r in layers.silver("crm_sales_details").where("sls_prd_key is not null and sls_order_dt is not null").collect():
        sold[r.sls_prd_key.upper().rstrip(" "), r.sls_order_dt.year, r.sls_order_dt.month] += r.sls_quantity or 0
    errors = [0.0, 0.0]
    for r in found:
        if r.month.year == 2025:
            actual, mean = sold[r.product_number, 2025, r.month.month], sum(sold[r.product_number, 2024, m] for m in range(1, 13)) / 12
            errors = [errors[0] + (actual - r.forecast_units) ** 2, errors[1] + (actual - mean) ** 2]
    assert math.sqrt(errors[0]) < 0.99 * math.sqrt(errors[1])


def test_forecasts_learn_seasons_only_from_the_past(spark):
    # Made-up sales: twice as many units each December, and a product that is new in the last year.
    rows = [("P1 ", y * 10000 + m * 100 + 5, 200 if m == 12 else 100) for y in range(2020, 2026) for m in range(1, 13)]
    rows += [("New", 20250605, 12), (None, 20240101, 9), ("P2", 0, 9), ("P3", 20240101, None)]

    def forecast(rows):
        raw = spark.createDataFrame([("SO1", p, 1, d, d, d, 10, q, 10) for p, d, q in rows], RAW["crm_sales_details"])
        return {(r.product_number, r.month): r.forecast_units for r in analyses.forecast_product_demand.over(Layers({"crm_sales_details": raw}.get)).collect()}

    found = forecast(rows)
    assert Counter(p for p, _ in found) == {"P1": 24, "P3": 24, "NEW": 12}
    for year in (2025, 2026):
        assert abs(found["P1", dt.date(year, 12, 1)] - 200) < 5 and abs(found["P1", dt.date(year, 5, 1)] - 100) < 5
        assert found["P3", dt.date(year, 5, 1)] == 0
    assert 1 < found["NEW", dt.date(2026, 5, 1)] < 3
    changed = forecast([r for r in rows if not r[1] or r[1] < 20250000] + [("P1", 20250301, 10_000)])
    for forecasts in (found, changed):
        assert sum(month.year == 2025 for _, month in forecasts) == 24
    assert all(math.isclose(found[k], v) for k, v in changed.items() if k[1].year == 2025)
    assert forecast([]) == {}


def test_comparison_counts_copies(spark):
    source = data_dir("sf0.001")
    own = gold.fact_sales_query(spark, source).count()
    found = {r.table_name: tuple(r)[1:] for r in deliveries.compare_delivery(spark, source).collect()}
    warehouse = deliveries.ingested(spark, source, [deliveries.LINES_TABLE, deliveries.OTHER_LINES_TABLE])
    assert list(found) == SOURCE_TABLES
    for name in SOURCE_TABLES:
        now = Counter(map(tuple, spark.read.parquet(f"{source}/{name}.parquet").select(*RAW[name].names).collect()))
        then = Counter(map(tuple, warehouse.read("bronze", name).select(*RAW[name].names).collect()))
        assert found[name] == (now.total(), then.total(), (now & then).total(), (now - then).total(), (then - now).total())
        stored = {tuple(r)[:-2]: (r.change, r.copies) for r in warehouse.read(deliveries.CHANGES_LAYER, name).collect()}
        assert stored == {**{k: ("removed", n) for k, n in (now - then).items()}, **{k: ("added", n) for k, n in (then - now).items()}}
    assert found["erp_px_cat_g1v2"][2] > 0
    assert gold.fact_sales_query(spark, source).count() == own
