"""Reference SQL for the pass-network jobs (DuckDB, views named after the
input tables), written independently of the Spark plans."""

# One row per pass; a graph is (matchid, teamid); null endpoints dropped.
_EDGES = """
kept AS (
  SELECT matchid, eventnum, any_value(id_t_br) AS teamid, any_value(id_p_adv) AS passer,
         any_value(id_p_pen) AS receiver
  FROM passes GROUP BY matchid, eventnum
),
edges AS (
  SELECT matchid, teamid, passer, receiver, count(*)::BIGINT AS weight
  FROM kept WHERE passer IS NOT NULL AND receiver IS NOT NULL
  GROUP BY matchid, teamid, passer, receiver
),
strength AS (
  SELECT matchid, teamid, player, sum(i)::BIGINT AS in_strength, sum(o)::BIGINT AS out_strength,
         (sum(i) + sum(o))::BIGINT AS total_strength
  FROM (
    SELECT matchid, teamid, passer AS player, 0 AS i, weight AS o FROM edges
    UNION ALL
    SELECT matchid, teamid, receiver AS player, weight AS i, 0 AS o FROM edges
  ) GROUP BY matchid, teamid, player
)
"""

_LABELS = """
versions AS (
  SELECT matchid, count(DISTINCT (hometeam, awayteam, homescore, awayscore)) AS versions,
         count(*)::BIGINT AS rows, min(hometeam) AS hometeam, min(awayteam) AS awayteam,
         min(homescore) AS homescore, min(awayscore) AS awayscore
  FROM passes GROUP BY matchid
),
labels AS (
  SELECT matchid, hometeam AS teamid, true AS is_home,
         CASE WHEN hometeam = awayteam OR awayscore <= homescore THEN 1 ELSE 0 END AS win
  FROM versions WHERE versions = 1
  UNION ALL
  SELECT matchid, awayteam, false, CASE WHEN awayscore > homescore THEN 1 ELSE 0 END
  FROM versions WHERE versions = 1 AND hometeam <> awayteam
)
"""

_CENTRAL = """
central AS (
  SELECT matchid, teamid,
    CASE WHEN count(*) >= 2 AND max(total_strength) > 0 THEN
      (count(*) - sum(total_strength) / max(total_strength)) / (count(*) - 1) END AS totcentr,
    CASE WHEN count(*) FILTER (WHERE in_strength > 0) >= 2 THEN
      (count(*) FILTER (WHERE in_strength > 0)
       - sum(in_strength) / max(in_strength)) / (count(*) FILTER (WHERE in_strength > 0) - 1) END AS incentr,
    CASE WHEN count(*) FILTER (WHERE out_strength > 0) >= 2 THEN
      (count(*) FILTER (WHERE out_strength > 0)
       - sum(out_strength) / max(out_strength)) / (count(*) FILTER (WHERE out_strength > 0) - 1) END AS outcentr
  FROM strength GROUP BY matchid, teamid
),
recip AS (
  SELECT e.matchid, e.teamid,
         sum(CASE WHEN e.passer <> e.receiver THEN least(e.weight, coalesce(b.weight, 0)) END)
         / sum(CASE WHEN e.passer <> e.receiver THEN e.weight END) AS reciprocity
  FROM edges e LEFT JOIN edges b
    ON b.matchid = e.matchid AND b.teamid = e.teamid AND b.passer = e.receiver AND b.receiver = e.passer
  GROUP BY e.matchid, e.teamid
)
"""

PASS_EDGE_LISTS_SQL = f"WITH {_EDGES} SELECT * FROM edges"

PASS_ADJACENCY_SQL = f"""
WITH {_EDGES}
SELECT a.matchid, a.teamid, a.player AS passer, b.player AS receiver,
       coalesce(e.weight, 0)::BIGINT AS weight
FROM strength a JOIN strength b ON a.matchid = b.matchid AND a.teamid = b.teamid
LEFT JOIN edges e ON e.matchid = a.matchid AND e.teamid = a.teamid
  AND e.passer = a.player AND e.receiver = b.player
"""

MATCH_PLAYERS_SQL = f"""
WITH {_EDGES}
SELECT matchid, teamid, player, out_strength AS passes_made, in_strength AS passes_received
FROM strength
"""

PLAYER_STRENGTH_SQL = f"""
WITH {_EDGES}
SELECT matchid, teamid, player, in_strength, out_strength, total_strength,
       total_strength / max(total_strength) OVER (PARTITION BY matchid, teamid) AS share_of_max
FROM strength
"""

TEAM_STRENGTH_SUMMARY_SQL = f"""
WITH {_EDGES}
SELECT matchid, teamid, count(*)::BIGINT AS players, sum(total_strength)::BIGINT AS strength_sum,
       avg(total_strength) AS strength_mean
FROM strength GROUP BY matchid, teamid
"""

TEAM_CENTRALIZATION_SQL = f"""
WITH {_EDGES}, {_CENTRAL}
SELECT matchid, teamid, totcentr, incentr, outcentr FROM central
"""

TEAM_RECIPROCITY_SQL = f"""
WITH {_EDGES}, {_CENTRAL}
SELECT matchid, teamid, reciprocity FROM recip
"""

MATCH_RESULT_CONFLICTS_SQL = f"""
WITH {_LABELS}
SELECT matchid, versions::BIGINT AS versions, rows FROM versions WHERE versions > 1
"""

MATCH_WIN_LABELS_SQL = f"""
WITH {_LABELS}
SELECT matchid, teamid, is_home, win::INTEGER AS win FROM labels
"""

TEAM_NETWORK_FEATURES_SQL = f"""
WITH {_EDGES}, {_LABELS}, {_CENTRAL}
SELECT c.matchid, c.teamid, c.incentr, c.outcentr, c.totcentr,
       (SELECT sum(total_strength) FROM strength s
        WHERE s.matchid = c.matchid AND s.teamid = c.teamid)::BIGINT AS totaldegree,
       r.reciprocity, l.win::INTEGER AS win
FROM central c
JOIN recip r ON r.matchid = c.matchid AND r.teamid = c.teamid
JOIN labels l ON l.matchid = c.matchid AND l.teamid = c.teamid
"""

TEAM_NETWORK_SUMMARY_SQL = f"""
WITH {_EDGES}, {_LABELS}, {_CENTRAL},
f AS (
  SELECT c.matchid, c.teamid, c.incentr, c.outcentr, c.totcentr,
         (SELECT sum(total_strength) FROM strength s
          WHERE s.matchid = c.matchid AND s.teamid = c.teamid) AS totaldegree,
         r.reciprocity, l.win
  FROM central c
  JOIN recip r ON r.matchid = c.matchid AND r.teamid = c.teamid
  JOIN labels l ON l.matchid = c.matchid AND l.teamid = c.teamid
)
SELECT teamid, count(*)::BIGINT AS matches, avg(win) AS win_rate, avg(incentr) AS mean_incentr,
       avg(outcentr) AS mean_outcentr, avg(totcentr) AS mean_totcentr,
       avg(totaldegree) AS mean_totaldegree, avg(reciprocity) AS mean_reciprocity
FROM f GROUP BY teamid
"""
