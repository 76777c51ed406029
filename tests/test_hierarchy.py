from tillwise.operators import hierarchy
from tillwise.schemas import SALES_TEAM


def _team(spark, links):
    rows = [(i, f"n{i}", None, "a", "p", m, "N", None) for i, m in links.items()]
    return spark.createDataFrame(rows, SALES_TEAM)


# Made-up reporting links: a tree, a broken link (manager 99 does not exist),
# a two-member cycle, a member above that cycle and a self-managed member.
LINKS = {1: None, 2: 1, 3: 2, 4: 3, 5: 1, 6: 99, 7: 8, 8: 7, 9: 7, 10: 10}


def _brute_top(links, member):
    seen, cur, depth = {member}, member, 0
    while True:
        nxt = links.get(cur)
        if nxt is None or nxt not in links:
            return cur, depth
        if nxt in seen:
            return None, None
        seen.add(nxt)
        cur, depth = nxt, depth + 1


def _brute_ancestors(links, member):
    seen, out, cur = {member}, [], member
    while True:
        nxt = links.get(cur)
        if nxt is None or nxt not in links or nxt in seen:
            return out
        out.append(nxt)
        seen.add(nxt)
        cur = nxt


def test_top_manager_matches_a_brute_force_walk(spark):
    got = {r.id: (r.top_manager_id, r.depth) for r in hierarchy.seller_reporting_chain(_team(spark, LINKS)).collect()}
    assert got == {m: _brute_top(LINKS, m) for m in LINKS}


def test_closure_matches_a_brute_force_walk(spark):
    got = sorted((r.member, r.ancestor) for r in hierarchy.reporting_closure(_team(spark, LINKS)).collect())
    want = sorted((m, a) for m in LINKS for a in _brute_ancestors(LINKS, m))
    assert got == want


def test_team_sales_roll_up_whole_trees(spark):
    import datetime as dt
    from decimal import Decimal

    team = _team(spark, LINKS)
    sales = spark.createDataFrame(
        [(s, dt.date(2024, 1, 5), Decimal("10.00")) for s in LINKS] + [(4, dt.date(2024, 2, 1), Decimal("1.00"))],
        "sales_person_id long, sales_date date, total_cost decimal(18,2)",
    )
    got = {(r.manager_id, r.sales_month): (r.team_size, r.team_sales) for r in hierarchy.manager_team_sales(sales, team).collect()}
    managers = {m for m in LINKS.values() if m in LINKS}
    for mgr in managers:
        tree = {mgr} | {m for m in LINKS if mgr in _brute_ancestors(LINKS, m)}
        assert got[(mgr, "2024-01")] == (len(tree), Decimal("10.00") * len(tree))
    assert got[(1, "2024-02")] == (5, Decimal("1.00"))
