"""DuckDB reference SQL for the graph queries with exact results."""

from tallyweave.queries.inputs_sql import (
    DECLARED_LABELS,
    DEFAULTED_LABELS,
    GRAPH,
    OWN_LABELS,
    TEXT_GRAPH,
    propagated_labels_cte,
    converged_labels_cte,
)

_COMPONENTS_CTE = f"{GRAPH}, {converged_labels_cte('components', OWN_LABELS, 'links')}"

_UPDATED_EDGES_CTE = """
valid_updates AS (
    SELECT * FROM edge_updates
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
      AND edit_kind IN ('add', 'remove')),
decisions AS (
    SELECT * FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, update_id DESC) = 1),
updated AS (
    SELECT src, dst, update_id AS last_update_id
    FROM edges FULL JOIN decisions USING (src, dst) WHERE edit_kind IS DISTINCT FROM 'remove')"""

_UPDATED_SEED_LABELS = (
    f"SELECT * FROM ({OWN_LABELS} UNION SELECT src, src FROM new_links)"
)

COMPONENT_SIZES_STAGED = f"""
WITH {TEXT_GRAPH}, {propagated_labels_cte(5, DECLARED_LABELS)}
SELECT label, count(*) AS size FROM labels GROUP BY label"""

COMPONENT_SIZES_DECLARED = f"""
WITH {TEXT_GRAPH}, {propagated_labels_cte(5, DECLARED_LABELS)}
SELECT label, count(*) AS size FROM labels JOIN declared USING (vertex_id) GROUP BY label"""

COMPONENT_SIZES_EARLY_STOP = f"""
WITH {TEXT_GRAPH}, {propagated_labels_cte(5, DEFAULTED_LABELS)}
SELECT label, count(*) AS size FROM labels GROUP BY label"""

COMPONENT_RULE_COMPARISON = f"""
SELECT label, coalesce(s.size, 0) AS n_staged, coalesce(d.size, 0) AS n_declared,
       coalesce(e.size, 0) AS n_early_stop,
       n_staged = n_declared AND n_declared = n_early_stop AS agree
FROM ({COMPONENT_SIZES_STAGED}) s
FULL JOIN ({COMPONENT_SIZES_DECLARED}) d USING (label)
FULL JOIN ({COMPONENT_SIZES_EARLY_STOP}) e USING (label)"""

GRAPH_AUDIT = f"""
WITH {TEXT_GRAPH}
SELECT (SELECT count(*) FROM graph_lines) AS n_lines,
       (SELECT count(*) FROM graph_lines ANTI JOIN adjacency USING (line_id)) AS n_rejected,
       (SELECT count(*) FROM declared) AS n_declared,
       (SELECT count(*) FROM (SELECT 1 FROM adjacency GROUP BY vertex_id HAVING count(*) > 1))
           AS n_repeated_ids,
       (SELECT count(*) FROM vertices ANTI JOIN declared USING (vertex_id)) AS n_undeclared,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM (SELECT 1 FROM listed GROUP BY src, dst HAVING count(*) > 1))
           AS n_repeated_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM (FROM edges EXCEPT SELECT dst, src FROM edges)) AS n_one_way,
       (SELECT count(*) FROM (FROM declared EXCEPT SELECT unnest([src, dst]) FROM edges))
           AS n_isolated"""

GRAPH_TEXT_INGEST = f"""
WITH {TEXT_GRAPH}
SELECT src, dst, count(*) AS n_listed, dst IN (FROM declared) AS dst_declared
FROM listed GROUP BY src, dst"""

GRAPH_SYMMETRIZE = f"""
WITH {TEXT_GRAPH}
SELECT src, dst, false AS added FROM edges WHERE src <> dst
UNION ALL SELECT *, true FROM (SELECT dst, src FROM edges EXCEPT FROM edges)"""

MIN_LABEL_FIXPOINT = f"""
WITH RECURSIVE {GRAPH}, {converged_labels_cte("labels", DEFAULTED_LABELS, "edges")}
SELECT * FROM labels"""

CUSTOM_PROPAGATION = f"""
WITH RECURSIVE {GRAPH},
ranked AS (SELECT *, row_number() OVER (ORDER BY degree DESC, vertex_id) AS label FROM out_degrees),
{propagated_labels_cte(5, "SELECT vertex_id, label FROM ranked")},
walks(label, vertex_id, hops) AS (
    SELECT label, vertex_id, 0 FROM ranked SEMI JOIN labels USING (label)
    UNION SELECT label, dst, hops + 1 FROM walks JOIN edges ON src = vertex_id WHERE hops < 5)
SELECT l.vertex_id, r.vertex_id AS leader, r.degree AS leader_degree, min(hops) AS hops
FROM labels l JOIN ranked r USING (label)
JOIN walks w ON w.label = l.label AND w.vertex_id = l.vertex_id GROUP BY ALL"""

PROPAGATION_TRACE = f"""
WITH RECURSIVE {GRAPH},
states(round_no, vertex_id, label, n_messages) AS (
    SELECT 0, vertex_id, vertex_id, 1::BIGINT FROM vertices
    UNION ALL
    SELECT t.round_no + 1, t.vertex_id, least(t.label, min(s.label)),
           count(*) FILTER (s.label < t.label)
    FROM states t LEFT JOIN edges ON dst = t.vertex_id LEFT JOIN states s ON s.vertex_id = src
    WHERE (SELECT sum(n_messages) FROM states) > 0 GROUP BY t.round_no, t.vertex_id, t.label)
SELECT round_no, sum(n_messages)::BIGINT AS n_messages,
       count(*) FILTER (n_messages > 0) AS n_changed, count(DISTINCT label) AS n_labels
FROM (FROM states WHERE round_no > 0 UNION ALL SELECT 1, NULL, NULL, 0) GROUP BY round_no"""

FIVE_ROUND_LABEL_CHECK = f"""
WITH RECURSIVE {_COMPONENTS_CTE}, {propagated_labels_cte(5, OWN_LABELS)}
SELECT c.label AS component, count(*) AS size, count(DISTINCT l.label) AS n_labels,
       count(*) FILTER (l.label <> c.label) AS n_wrong
FROM components c JOIN labels l USING (vertex_id) GROUP BY c.label"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_COMPONENTS_CTE} SELECT *, count(*) OVER (PARTITION BY label) AS size FROM components"""

COMPONENT_PROFILES = f"""
WITH RECURSIVE {_COMPONENTS_CTE}
SELECT label, count(*) AS size, (sum(degree) // 2)::BIGINT AS n_links,
       first(vertex_id ORDER BY degree DESC, vertex_id) AS hub, max(degree) AS max_degree,
       n_links = size - 1 AS is_tree
FROM components JOIN degrees USING (vertex_id) GROUP BY label"""

LARGEST_COMPONENT_EXTRACT = f"""
WITH RECURSIVE {_COMPONENTS_CTE}
SELECT src, dst FROM edges JOIN components ON vertex_id = src
WHERE label = (SELECT label FROM components GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)"""

STRONGLY_CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {GRAPH},
reached(label, vertex_id) AS (
    SELECT vertex_id, vertex_id FROM vertices
    UNION SELECT label, dst FROM reached JOIN edges ON src = vertex_id WHERE dst > label),
reaching(label, vertex_id) AS (
    SELECT vertex_id, vertex_id FROM vertices
    UNION SELECT label, src FROM reaching JOIN edges ON dst = vertex_id WHERE src > label)
SELECT vertex_id, min(label) AS label, count(*) OVER (PARTITION BY min(label)) AS size
FROM reached JOIN reaching USING (label, vertex_id) GROUP BY vertex_id"""

DEGREE_HISTOGRAM = f"""
WITH {GRAPH}
SELECT direction, degree, count(*) AS n_vertices FROM (
    SELECT 'out' AS direction, degree FROM out_degrees
    UNION ALL
    SELECT 'in', count(src) FROM vertices LEFT JOIN edges ON dst = vertex_id GROUP BY vertex_id)
GROUP BY ALL"""

GRAPH_LAPLACIAN = f"""
WITH {GRAPH},
numbered AS (SELECT *, row_number() OVER (ORDER BY vertex_id) - 1 AS n FROM degrees)
SELECT n AS i, n AS j, degree::DOUBLE AS v FROM numbered WHERE degree > 0
UNION ALL
SELECT a.n, b.n, -1
FROM links JOIN numbered a ON a.vertex_id = src JOIN numbered b ON b.vertex_id = dst"""

TRIANGLE_COUNTS = f"""
WITH {GRAPH},
closed AS (
    SELECT a.src AS vertex_id, count(*) AS n
    FROM links a JOIN links b ON a.src = b.src AND a.dst < b.dst
    JOIN links c ON c.src = a.dst AND c.dst = b.dst GROUP BY a.src)
SELECT vertex_id, degree, coalesce(n, 0) AS n_triangles,
       coalesce(2 * n / (degree * (degree - 1)), 0) AS clustering
FROM degrees LEFT JOIN closed USING (vertex_id)"""

K_CORE = f"""
WITH RECURSIVE {GRAPH},
peeled(vertex_id, degree) USING KEY (vertex_id) AS (
    SELECT vertex_id, degree FROM degrees
    UNION ALL
    SELECT held.vertex_id, held.degree - count(*)
    FROM peeled news JOIN links ON src = news.vertex_id
    JOIN recurring.peeled held ON held.vertex_id = dst
    WHERE news.degree < 5 AND held.degree >= 5 GROUP BY held.vertex_id, held.degree)
SELECT vertex_id, degree AS core_degree FROM peeled WHERE degree >= 5"""

_VOTING_STEPS = ",".join(
    f"""
vote_{n + 1} AS MATERIALIZED (
    SELECT vertex_id, label FROM (
        FROM vote_{n} UNION ALL SELECT dst, label FROM links JOIN vote_{n} ON vertex_id = src)
    GROUP BY vertex_id, label
    QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY count(*) DESC, label) = 1)"""
    for n in range(5)
)

MAJORITY_LABEL_COMMUNITIES = f"""
WITH {GRAPH}, vote_0 AS ({OWN_LABELS}), {_VOTING_STEPS}
SELECT *, count(*) OVER (PARTITION BY label) AS size FROM vote_5"""

HOP_DISTANCES = f"""
WITH RECURSIVE {GRAPH},
reached(vertex_id, hops, parent) USING KEY (vertex_id) AS (
    (SELECT vertex_id, 0, NULL::BIGINT FROM out_degrees ORDER BY degree DESC, vertex_id LIMIT 1)
    UNION ALL
    SELECT dst, news.hops + 1, min(src)
    FROM reached news JOIN edges ON src = news.vertex_id
    ANTI JOIN recurring.reached held ON held.vertex_id = dst GROUP BY dst, news.hops)
SELECT * FROM vertices LEFT JOIN reached USING (vertex_id)"""

_PAGERANK_STEPS = ",".join(
    f"""
scores_{n + 1} AS MATERIALIZED (
    SELECT t.vertex_id, t.degree, t.n,
           0.15 / t.n + 0.85 * (
               coalesce(sum(s.score / s.degree), 0)
               + (SELECT coalesce(sum(score), 0) FROM scores_{n} WHERE degree = 0) / t.n) AS score
    FROM scores_0 t LEFT JOIN edges ON dst = t.vertex_id
    LEFT JOIN scores_{n} s ON s.vertex_id = src GROUP BY t.vertex_id, t.degree, t.n)"""
    for n in range(10)
)

PAGERANK = f"""
WITH {GRAPH},
scores_0 AS (SELECT *, count(*) OVER () AS n, 1 / n AS score FROM out_degrees), {_PAGERANK_STEPS}
SELECT vertex_id, score FROM scores_10"""

GRAPH_APPLY_UPDATES = f"WITH {GRAPH}, {_UPDATED_EDGES_CTE} SELECT * FROM updated"

COMPONENTS_AFTER_UPDATES = f"""
WITH RECURSIVE {_COMPONENTS_CTE}, {_UPDATED_EDGES_CTE},
new_links AS (SELECT src, dst FROM updated UNION SELECT dst, src FROM updated),
{converged_labels_cte("new_components", _UPDATED_SEED_LABELS, "new_links")}
SELECT vertex_id, o.label AS old_label, n.label AS new_label
FROM new_components n LEFT JOIN components o USING (vertex_id)
WHERE o.label IS DISTINCT FROM n.label"""

STREAM_VERTEX_DEGREES = f"""
WITH {GRAPH}, {_UPDATED_EDGES_CTE}
SELECT vertex_id, count(*) FILTER (is_src) AS out_degree, count(*) FILTER (NOT is_src) AS in_degree
FROM (SELECT unnest([src, dst]) AS vertex_id, unnest([true, false]) AS is_src FROM updated)
GROUP BY vertex_id"""

STREAM_COMPONENT_SIZES = f"""
WITH RECURSIVE {GRAPH}, {_UPDATED_EDGES_CTE},
additions AS (SELECT src, dst FROM valid_updates WHERE edit_kind = 'add'),
new_links AS (FROM links UNION FROM additions UNION SELECT dst, src FROM additions),
{converged_labels_cte("groups", _UPDATED_SEED_LABELS, "new_links")}
SELECT label, count(*) AS size FROM groups GROUP BY label"""
