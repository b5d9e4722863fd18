"""Audit, violation sets, pass motifs and attribute effects against SQL or plain counts."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from fieldwork.plans import audits, passes, venues
from fieldwork.plans.audits_sql import INSPECTION_EXTRACT_AUDIT_SQL
from fieldwork.plans.inspections import cleaned_extract, current_violation_codes
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_audit(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    got = audits.inspection_extract_audit(spark, data_dir, f"{scratch}/faulty")
    assert_same(got, duck(data_dir), INSPECTION_EXTRACT_AUDIT_SQL)
    faulty = Counter()
    for r in spark.read.parquet(f"{scratch}/faulty").select("copies", "rules").collect():
        for rule in r.rules:
            faulty[rule] += r.copies - (rule == "repeated")
    assert faulty == Counter({r.rule: r.failed for r in got.collect() if r.failed})


def test_violation_sets(spark, sf001):
    current = {r.violationcode for r in current_violation_codes(spark, sf001).collect()}
    cited = defaultdict(set)
    for r in cleaned_extract(spark, sf001).select("camis", "inspdate", "violcode").collect():
        cited[r.camis, r.inspdate] |= {r.violcode} & current
    counts = Counter(s for codes in cited.values() for n in range(1, len(codes) + 1) for s in combinations(sorted(codes), n))
    want = {s: n for s, n in counts.items() if len(s) > 1 and n > 10}
    got = {tuple(r.codes): r for r in audits.violations_cited_together(spark, sf001, more_than=10).collect()}
    assert want and {s: r.inspections for s, r in got.items()} == want
    for s, r in got.items():
        chance = 1.0
        for code in s:
            chance *= counts[code,] / len(cited)
        assert r.size == len(s) and r.lift == pytest.approx(want[s] / len(cited) / chance)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_pass_motifs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    matches = defaultdict(dict)
    for r in spark.read.parquet(f"{data_dir}/passes.parquet").collect():
        matches[r.matchid][r.eventnum] = r
    want = Counter()
    for match, events in matches.items():
        row = [events[n] for n in sorted(events)]
        for three in zip(row, row[1:], row[2:]):
            players = [three[0].id_p_adv, *(p.id_p_pen for p in three)]
            whole = all(p.id_p_adv and p.id_p_pen and p.id_p_adv != p.id_p_pen for p in three)
            if whole and len({(p.id_t_br, p.period) for p in three}) == 1 and all(p.id_p_pen == q.id_p_adv for p, q in zip(three, three[1:])):
                names = list(dict.fromkeys(players))
                want[match, three[0].id_t_br, "".join("ABCD"[names.index(p)] for p in players)] += 1
    assert {(r.matchid, r.teamid, r.motif): r.n for r in passes.pass_sequence_motifs(spark, data_dir).collect()} == dict(want)


def test_attribute_effects(spark, sf0001):
    stars = {r.business_id: (r.stars, set(r.categories or []) - {None}) for r in venues.venues(spark, sf0001).collect()}
    with_path = defaultdict(list)
    for r in venues.attribute_flatten(spark, sf0001).filter("value is not null").collect():
        for category in stars[r.business_id][1]:
            with_path[category, r.path].append((r.value, stars[r.business_id][0]))
    got = venues.attribute_effect_by_category(spark, sf0001).collect()
    assert len(got) == sum(len({v for v, _ in rows}) for rows in with_path.values())
    mean = lambda xs: pytest.approx(sum(xs) / len(xs)) if xs else None
    for r in got:
        own = [s for v, s in with_path[r.category, r.path] if v == r.value]
        other = [s for v, s in with_path[r.category, r.path] if v != r.value]
        assert (r.venues, r.mean_stars, r.other_venues, r.other_mean_stars) == (len(own), mean(own), len(other), mean(other))
